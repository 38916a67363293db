"""Text cleaning expressions: missing-value tokens, canonical product codes, labels, flags.

Every function maps Column -> Column and stays inside Spark's JVM expressions, so the
cleaners fuse into one whole-stage-codegen projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-cell texts that spreadsheet and CSV readers treat as an empty cell.
MISSING_VALUE_TOKENS = (
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# The Unicode White_Space characters (tab to carriage return, space, next line, no-break
# space, ogham space mark, en quad to hair space, line and paragraph separators, narrow
# no-break space, medium mathematical space, ideographic space).
UNICODE_WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Texts that count as an active product, compared after lowercasing, without trimming.
ACTIVE_FLAG_TEXTS = ("true", "1", "yes")


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The token list as a SQL IN list; none of the tokens holds a quote or a backslash.
_TOKEN_SQL = ", ".join(f"'{t}'" for t in MISSING_VALUE_TOKENS)


def is_missing_token(c: Column | str) -> Column:
    """True when the whole cell equals a missing-value token (exact, case and spaces count).

    For a column name the test is built as one SQL expression, which costs one call into
    the JVM instead of one per token; Spark evaluates it as a hash-set lookup either way.
    """
    if isinstance(c, str):
        return F.expr(f"`{c}` IN ({_TOKEN_SQL})")
    return c.isin(*MISSING_VALUE_TOKENS)


def null_missing_tokens(c: Column | str) -> Column:
    """Null a cell whose whole text is a missing-value token; keep everything else."""
    if isinstance(c, str):
        return F.expr(f"CASE WHEN `{c}` IN ({_TOKEN_SQL}) THEN NULL ELSE `{c}` END")
    return F.when(~is_missing_token(c) | c.isNull(), c)


def strip_unicode(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (no regular expression needed)."""
    return F.btrim(col_of(c), F.lit(UNICODE_WHITE_SPACE))


def normalise_code(c: Column | str) -> Column:
    """Canonical product code, the only join key.

    In order: strip Unicode white space, uppercase, turn each run of underscores, dots and
    white space into one hyphen, delete all but A-Z, 0-9 and hyphen. Existing hyphens are
    not merged. Null stays null; pure junk becomes ''.
    """
    c = col_of(c)
    upper = F.upper(strip_unicode(c))
    hyphenated = F.regexp_replace(upper, f"[_.{UNICODE_WHITE_SPACE}]+", "-")
    # Most codes are canonical already, which one look at them tells.
    return F.when(c.rlike(r"\A[A-Z0-9\-]*\z"), c).otherwise(F.regexp_replace(hyphenated, r"[^A-Z0-9\-]", ""))


def fill_label(c: Column | str, missing: str = "Unknown") -> Column:
    """Null becomes `missing`; other text loses edge white space (case kept, blank gives '')."""
    return strip_unicode(F.coalesce(col_of(c), F.lit(missing)))


def parse_flag(c: Column | str) -> Column:
    """True when the lowercased text is exactly 'true', '1' or 'yes'; false otherwise, null too."""
    return F.coalesce(F.lower(col_of(c)).isin(*ACTIVE_FLAG_TEXTS), F.lit(False))
