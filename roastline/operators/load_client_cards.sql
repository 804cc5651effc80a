-- The loaded client_cards table.
SELECT * FROM client_cards
