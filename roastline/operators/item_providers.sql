-- Supply lines with their provider's name and country.
SELECT DISTINCT s.barcode, s.taxid, p.name, p.country, s.cost FROM supply_lines s JOIN providers p ON p.taxid = s.taxid
