"""Text normalisation, tokenisation and feature extraction."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sievelab.functions.expressions import ColumnOrName, as_column

ASCII_SPACE = r"\s"
UNICODE_SPACE = r"\p{IsWhite_Space}"


def normalize_text(text: ColumnOrName, ascii_only: bool = True) -> Column:
    """Lowercase and trim text, keeping only letters, digits and whitespace, so `It's` becomes `its`."""
    strip_pattern = (
        rf"[^A-Za-z0-9{ASCII_SPACE}]+"
        if ascii_only
        else rf"[^\p{{L}}\p{{N}}{UNICODE_SPACE}]+"
    )
    return F.trim(F.lower(F.regexp_replace(text, strip_pattern, "")))


def tokenize(text: ColumnOrName, delimiters: str = ASCII_SPACE) -> Column:
    """Split text into non-empty tokens on the regex character class `delimiters`."""
    return F.array_remove(F.split(text, f"[{delimiters}]+"), "")


def matches_any(
    text: ColumnOrName, prefixes: Sequence[str] = (), patterns: Sequence[str] = ()
) -> Column:
    """Check whether text starts with any of `prefixes` or contains any of `patterns`; both are regular expressions."""
    is_match = F.lit(False)
    for regex in [rf"\A(?:{prefix})" for prefix in prefixes] + list(patterns):
        is_match |= as_column(text).rlike(regex)
    return is_match


def extract_title(full_name: ColumnOrName) -> Column:
    """Extract the lowercase title, including its full stop, from a name formatted as `Surname, Title. Given names`."""
    title = F.nullif(F.regexp_extract(full_name, r"\A[^,]*,([^.]*\.)", 1), F.lit(""))
    return F.concat(F.lower(F.trim(F.rtrim(title, F.lit(".")))), F.lit("."))


def token_initials(text: ColumnOrName, default: str) -> Column:
    """Return the first character of each space-separated token in order, or `[default]` if there are no tokens."""
    initials = F.transform(tokenize(text, " "), lambda token: F.substring(token, 1, 1))
    return F.when(F.trim(text) != "", initials).otherwise(F.array(F.lit(default)))


def score_features(score: ColumnOrName, blowout_margin: int = 5) -> dict[str, Column]:
    """Extract `outcome`, `win_score`, `loss_score`, `margin` and `blowout` from a leading score such as `W 7-2`.

    All features are null if the string does not match.
    """
    outcome, win_score, loss_score = (
        F.regexp_extract(score, r"\A([WL]) ([0-9]+)-([0-9]+)", i) for i in (1, 2, 3)
    )
    win_score = win_score.try_cast("int")
    loss_score = loss_score.try_cast("int")
    return {
        "outcome": F.nullif(outcome, F.lit("")),
        "win_score": win_score,
        "loss_score": loss_score,
        "margin": win_score - loss_score,
        "blowout": win_score - loss_score >= blowout_margin,
    }
