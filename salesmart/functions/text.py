"""Text rules for raw export cells: null tokens, stripping, names, customer codes and statuses.

All rules are built-in column expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The missing-value tokens of common CSV readers, compared exactly (case-sensitive, untrimmed).
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Raw payment statuses (after stripping and lower-casing) and the canonical status they mean.
# Anything else, null included, means pending.
STATUS_MAP = {
    "paid": "paid",
    "pagado": "paid",
    "completado": "paid",
    "completed": "paid",
    "pending": "pending",
    "processing": "pending",
    "refunded": "refunded",
    "cancelled": "cancelled",
    "canceled": "cancelled",
}
DEFAULT_STATUS = "pending"

# The name every missing customer name becomes.
UNKNOWN = "unknown"

# Unicode white space (the White_Space property): tab to carriage return, space, next line,
# no-break space, ogham space, the en quad to hair space block, line and paragraph separators,
# narrow no-break space, medium mathematical space and ideographic space.
WHITE_SPACE = ("\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
               "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs and newlines included).

    Only the two ends of the text are inspected, so long descriptions cost no more than short ones.
    """
    return F.trim(col_of(c), F.lit(WHITE_SPACE))


def null_token(c: str | Column, tokens=NULL_TOKENS) -> Column:
    """Null when the cell is null or exactly one of the missing-value tokens, else the cell."""
    c = col_of(c)
    return F.when(~c.isin(*tokens), c)


def normalize_text(c: str | Column) -> Column:
    """Stripped text; null when null, blank or exactly 'nan' after stripping. Case is kept."""
    return known_text(strip(null_token(c)))


def known_text(stripped: str | Column, missing: str = "nan") -> Column:
    """A stripped text, or null when it is blank or exactly ``missing``."""
    t = col_of(stripped)
    return F.when(~t.isin("", missing), t)


def normalize_customer_name(c: str | Column) -> Column:
    """Stripped, lower-cased name; 'unknown' when missing, blank or 'nan'. Never null."""
    return F.coalesce(known_text(F.lower(strip(null_token(c)))), F.lit(UNKNOWN))


def normalize_customer_id(c: str | Column) -> Column:
    """Stripped, upper-cased customer code; null when missing, blank or 'NAN'."""
    return known_text(F.upper(strip(null_token(c))), "NAN")


def name_hash_id(name: Column) -> Column:
    """'C-' and the first 16 hex digits of the SHA-1 of the UTF-8 name."""
    return F.concat(F.lit("C-"), F.substring(F.sha1(F.encode(name, "UTF-8")), 1, 16))


def derive_customer_id(customer_id: str | Column, customer_name: str | Column) -> Column:
    """The normalised code, or a stable hash of the normalised name when there is no code."""
    return F.coalesce(normalize_customer_id(customer_id), name_hash_id(normalize_customer_name(customer_name)))


def canonical_status(c: str | Column, mapping: dict[str, str] | None = None,
                     default: str = DEFAULT_STATUS) -> Column:
    """Map a raw status onto paid, pending, refunded or cancelled. Never null."""
    return read_status(F.lower(strip(null_token(c))), mapping, default)


def read_status(text: str | Column, mapping: dict[str, str] | None = None, default: str = DEFAULT_STATUS) -> Column:
    """The canonical status that a stripped, lower-cased text means."""
    mapping = STATUS_MAP if mapping is None else mapping
    key = col_of(text)
    expr = None
    for target in dict.fromkeys(mapping.values()):
        sources = [k for k, v in mapping.items() if v == target]
        expr = (F.when(key.isin(*sources), F.lit(target)) if expr is None
                else expr.when(key.isin(*sources), F.lit(target)))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))
