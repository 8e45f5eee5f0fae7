"""Shop price text to decimal."""

from pyspark.sql import Column, functions as F

# Characters dropped before reading a price: space, no-break space, narrow no-break space,
# apostrophe and right single quotation mark (thousands separators of the shop's locales).
IGNORED_IN_PRICE = r"[ \x{A0}\x{202F}'\x{2019}]"


def parse_price(col: Column) -> Column:
    """Read a price written in any of the shop's locales as decimal(18,2).

    After removing spaces and apostrophes the text must be digits separated only by '.' or ','.
    A final separator followed by exactly two digits is the decimal point; every other separator
    groups thousands. '1.234,50', '1 234,50' and '1,234.50' all read as 1234.50, '249' as 249.00.
    Anything else, and a value too large for decimal(18,2), is null.
    """
    s = F.regexp_replace(col, IGNORED_IN_PRICE, "")
    well_formed = s.rlike(r"^[0-9]+([.,][0-9]+)*\z")
    has_cents = s.rlike(r"[.,][0-9]{2}\z")
    digits = F.regexp_replace(s, "[.,]", "")
    n = F.length(digits)
    cents_text = F.concat(digits.substr(F.lit(1), n - 2), F.lit("."), digits.substr(n - 1, F.lit(2)))
    text = F.when(has_cents, cents_text).otherwise(digits)
    return F.when(well_formed, text.try_cast("decimal(18,2)"))
