"""Traffic analyses implemented as DataFrame transformations.

An argument named ``reports`` is a DataFrame of complete position reports, as returned by
``sources.tables.load_reports`` or ``operators.parsing.filter_valid_reports``. It may contain duplicates and
out-of-range values. An argument named ``raw_reports`` may also contain null fields.
"""
