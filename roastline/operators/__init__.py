"""DataFrame-in, DataFrame-out operators of the retail model.

* :mod:`load` builds the 16 typed tables from the raw feeds;
* :mod:`quality` audits keys, required columns, foreign keys, codes and widths;
* :mod:`sales` and :mod:`reports` summarise and rank sales;
* :mod:`providers` compares suppliers and places restocking orders;
* :mod:`clients` moves deleted clients' data and links reviews to purchases;
* :mod:`approx` gives bounded-error answers for very large inputs.
"""
