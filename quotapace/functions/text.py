"""Key cleaning and display text as Spark column expressions.

The exports are typed by hand: keys come in mixed case, padded with spaces,
tabs or no-break spaces. Plain ``trim`` only removes ASCII spaces, so the
cleaning trims the whole Unicode White_Space set instead.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The Unicode White_Space characters: tab, line feed, vertical tab, form
#: feed, carriage return, space, next line, no-break space, ogham space mark,
#: en quad through hair space, line and paragraph separators, narrow
#: no-break space, medium mathematical space and ideographic space.
UNICODE_WHITESPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680"
                      + "".join(chr(c) for c in range(0x2000, 0x200B))
                      + "\u2028\u2029\u202f\u205f\u3000")

#: Missing cells are read as this text before cleaning, so they group and
#: join like any other value ('NAN' after upper-casing).
MISSING_TEXT = "nan"

#: Channel values that the business treats as another channel.
CHANNEL_ALIASES = {"EXTERNO": "PAP"}

#: Label of the daily total line of the day-by-day matrix.
DAILY_TOTAL_LABEL = "Total Realizado"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove Unicode white space at both ends.

    ``trim`` with an explicit character set is a plain scan from each end,
    far cheaper per row than a Unicode-aware regular expression.
    """
    return F.trim(_col(c), F.lit(UNICODE_WHITESPACE))


def clean_key(c) -> Column:
    """Trim Unicode white space, upper-case; a missing cell becomes 'NAN'.

    Nothing else is normalised: composed and decomposed accents, and inner
    no-break spaces, stay distinct.
    """
    return F.upper(strip_ws(F.coalesce(_col(c), F.lit(MISSING_TEXT))))


def clean_key_lower(c) -> Column:
    """Daily-matrix cleaning: trim, lower-case, no-break spaces to spaces, missing as 'nan'."""
    return F.translate(F.lower(strip_ws(F.coalesce(_col(c), F.lit(MISSING_TEXT)))),
                       "\u00a0", " ")


def alias_values(c, mapping: Mapping[str, str] = CHANNEL_ALIASES) -> Column:
    """Whole-value recode (by default EXTERNO -> PAP); other values unchanged."""
    col = _col(c)
    if not mapping:
        return col
    expr = None
    for src, dst in mapping.items():
        expr = (F.when(col == F.lit(src), F.lit(dst)) if expr is None
                else expr.when(col == F.lit(src), F.lit(dst)))
    return expr.otherwise(col)


def clean_channel(c) -> Column:
    """Cleaned channel with the business alias applied."""
    return alias_values(clean_key(c))


def title_case(c) -> Column:
    """Upper-case the first letter after any non-letter, lower-case the rest.

    ``initcap`` only starts words after spaces ('Porta-a-porta'); splitting
    after every non-letter first gives 'Porta-A-Porta'.
    """
    pieces = F.split(F.lower(_col(c)), r"(?<=\P{L})")
    return F.array_join(F.transform(pieces, lambda w: F.initcap(w)), "")


def clean_selection(values, lower: bool = False) -> list[str]:
    """Selection values from a request: trimmed, case-folded, blanks dropped."""
    out = []
    for v in values or ():
        if v is None:
            continue
        s = str(v).strip()
        if not s:
            continue
        out.append(s.lower() if lower else s.upper())
    return out
