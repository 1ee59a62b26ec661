"""Normalization of free text and labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlens.functions.sql_text import map_literal, is_in_sql, quoted

# Every character with the Unicode White_Space property.
WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        (
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)

_NOT_WHITE_SPACE = r"\P{IsWhite_Space}"
_WORDS_OR_SEPARATORS = r"[\p{L} ]++|[^\p{L} ]++"

# Fast paths for the common cases: text that is already title-cased, and text that only needs ``initcap``.
_TITLE_CASE_WORDS = r"^\p{Lu}\p{Ll}*+(?:[ &',.-]++\p{Lu}\p{Ll}*+)*+\z"
_PLAIN_WORDS = r"^\p{L}++(?: \p{L}++)*+\z"


def _trim_sql(expr: str) -> str:
    return f"btrim({expr}, {quoted(WHITE_SPACE)})"


def _title_case_sql(expr: str) -> str:
    """Build SQL to title-case text. ``initcap`` only breaks words on spaces, so split on other non-letters first."""
    segments = (
        f"regexp_extract_all({_trim_sql(expr)}, {quoted(_WORDS_OR_SEPARATORS)}, 0)"
    )
    return f"""
        CASE
            WHEN {expr} RLIKE {quoted(_TITLE_CASE_WORDS)} THEN {expr}
            WHEN {expr} RLIKE {quoted(_PLAIN_WORDS)} THEN initcap({expr})
            ELSE array_join(transform({segments}, piece -> initcap(piece)), '')
        END"""


def _normalize_unless_common(
    column: str, common_labels: Sequence[str], normalized: str
) -> Column:
    """Return null for blanks, common labels unchanged, and the expensive ``normalized`` expression otherwise.

    The outer ``CASE`` is the only source of nulls, so the optimiser can evaluate ``IS NULL`` from it alone.
    Text that starts with a printable ASCII character is not blank, so most rows skip the regex.
    """
    column_sql = f"`{column}`"
    has_text = f"({column_sql} >= '!' AND {column_sql} < '~') OR {column_sql} RLIKE {quoted(_NOT_WHITE_SPACE)}"
    value = (
        f"IF({is_in_sql(column, common_labels)}, {column_sql}, {normalized})"
        if common_labels
        else normalized
    )
    return F.expr(f"CASE WHEN {has_text} THEN coalesce({value}, '') END")


def normalize_text(
    column: str, common_labels: Sequence[str] = (), keep_upper: str | None = None
) -> Column:
    """Trim a column and capitalise every run of letters: `` o'neil-SMITH`` gives ``O'Neil-Smith``, blank gives null.

    ``usual`` lists labels that most rows hold. They are left as they are, and text that differs from one
    only in case or padding becomes that label, so ``ct scan`` can give ``CT Scan``. ``keep_upper`` is an
    abbreviation to write in capitals wherever a word starts with it.
    """
    normalized = _title_case_sql(f"`{column}`")
    case_overrides = {
        label.title(): label for label in common_labels if label.title() != label
    }
    if keep_upper:
        normalized = (
            f"replace({normalized}, {quoted(keep_upper.title())}, {quoted(keep_upper)})"
        )
    if case_overrides:
        normalized = (
            f"coalesce({map_literal(case_overrides)}[{normalized}], {normalized})"
        )
    return _normalize_unless_common(column, common_labels, normalized)


def canonical_label(
    column: str, labels: Sequence[str], aliases: Mapping[str, str] | None = None
) -> Column:
    """Trim a column and map labels and aliases to their canonical label, ignoring case.

    Unmatched values are only trimmed, and blanks become null.
    """
    label_mapping = {label: label for label in labels} | dict(aliases or {})
    lookup = map_literal(
        {variant.lower(): label for variant, label in label_mapping.items()}
    )
    trimmed = _trim_sql(f"`{column}`")
    return _normalize_unless_common(
        column, labels, f"coalesce({lookup}[lower({trimmed})], {trimmed})"
    )


def snake_case(header: Column | str) -> Column:
    """Turn a header such as `` Date of Admission*`` into the name ``date_of_admission``."""
    lowercased = F.lower(F.btrim(header, F.lit(WHITE_SPACE)))
    return F.regexp_replace(F.translate(lowercased, " ", "_"), "[^a-z0-9_]", "")
