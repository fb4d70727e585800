"""Expressions that parse raw string fields into clean text, codes and numbers. None of them fails on malformed input."""

from collections.abc import Mapping

from peerlens.functions.expressions import is_finite, literal

# Unicode space separators (category Zs), which do not include tabs.
SPACE_SEPARATORS = " \u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u202f\u205f\u3000"

# The largest double below 0.5. Adding it and truncating rounds every double half away from zero,
# and avoids the BigDecimal that `round` allocates for each row.
JUST_UNDER_HALF = "0.49999999999999994D"


def trim_spaces(text: str) -> str:
    """Trim leading and trailing Unicode space separators.

    Trimming a set of characters is several times slower than trimming plain spaces, so it is done only for
    values that start or end with a non-ASCII character.
    """
    trimmed = f"trim({text})"
    has_ascii_ends = (
        f"{trimmed} < '\N{NO-BREAK SPACE}' AND substring(binary({trimmed}), -1) < x'80'"
    )
    return f"if({has_ascii_ends}, {trimmed}, btrim({text}, '{SPACE_SEPARATORS}'))"


def blank_to_null(text: str) -> str:
    """Replace empty strings with null."""
    return f"if({text} = '', NULL, {text})"


def decoded(code: str, labels: Mapping[str, str]) -> str:
    """Map a code to its label. Unmapped codes pass through unchanged."""
    cases = " ".join(
        f"WHEN {literal(key)} THEN {literal(label)}" for key, label in labels.items()
    )
    return f"CASE {code} {cases} ELSE {code} END"


def to_number(text: str) -> str:
    """Parse a decimal number with optional sign, exponent and surrounding spaces as a double; otherwise return null.

    A plain cast would also accept 'NaN', '5d', '0x1p3' or tab padding. None of those starts with 1 to 9 and ends
    in a digit, so typical values take a fast path that skips the slower regex check.
    """
    fast_path = f"{text} >= '1' AND contains(binary('0123456789'), substring(binary({text}), -1))"
    return rf"try_cast(if({fast_path} OR {text} RLIKE r'^ *[0-9.eE+-]+ *\z', {text}, NULL) AS double)"


def infinity_to_null(number: str) -> str:
    """Replace non-finite values with null. Numbers that overflow a double are parsed as infinity."""
    return f"if({is_finite(number)}, {number}, NULL)"


def to_count(number: str) -> str:
    """Round half away from zero and cast to int, returning null on overflow."""
    return f"try_cast({number} + signum({number}) * {JUST_UNDER_HALF} AS int)"
