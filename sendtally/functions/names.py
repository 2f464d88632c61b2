"""Parse and validate campaign names of the form ``yyMMdd_label$source$medium$name``.

Only one-off campaigns have the date prefix. The last three fields are the UTM triple used to tag
the campaign's links; an A/B test lists one UTM name per variation, separated by commas.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    coalesce,
    concat,
    element_at,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    when,
)

from sendtally.functions.dates import parse_compact_day

# Prefix for tags that record a campaign's previous name.
RENAME_TAG_PREFIX = "Name changes: "


def _split_name(name: Column) -> Column:
    return split(name, r"\$")


def has_utm(name: Column) -> Column:
    """Return whether the name has a label and at least three more fields. False for a null name."""
    return name.isNotNull() & (size(_split_name(name)) >= 4)


def utm_triple(name: Column) -> tuple[Column, ...]:
    """Extract the UTM source, medium and name, or three empty strings if there is no triple."""
    fields = _split_name(name)
    has_triple = has_utm(name)
    return tuple(
        when(has_triple, element_at(fields, n)).otherwise("") for n in (-3, -2, -1)
    )


def split_ab_names(utm_name: Column) -> Column:
    """Split a UTM name on commas without trimming whitespace."""
    return split(utm_name, ",")


def variation_utm_name(utm_name: Column, variation_name: Column) -> Column:
    """Return the UTM name used to track a fact row.

    A variation listed in the campaign's UTM name uses its own name, and an unnamed one (``''``)
    uses the empty string. All other rows, including those with no variation, use the full UTM name.
    """
    use_variation = (variation_name == "") | array_contains(
        split_ab_names(utm_name), variation_name
    )
    return when(use_variation, variation_name).otherwise(utm_name)


def is_one_off_name(name: Column) -> Column:
    """Return whether the name starts with six Unicode digits, an underscore and a label."""
    return name.rlike(r"\A\p{Nd}{6}_[^\n]")


def one_off_date(name: Column) -> Column:
    """Parse the send date (years 2000 to 2099) from a one-off campaign name, or return null."""
    return when(
        is_one_off_name(name), parse_compact_day(concat(lit("20"), name.substr(1, 6)))
    )


def label_words(name: Column) -> Column:
    """Tokenise the label before the UTM triple into distinct lowercase Unicode words."""
    label = lower(regexp_replace(coalesce(name, lit("")), r"(\$[^$]*){3}\z", ""))
    return array_distinct(regexp_extract_all(label, lit(r"\p{L}[\p{L}\p{M}]+"), 0))


def rename_tag(old_name: Column, new_name: Column) -> Column:
    """Build the tag that records a rename; null unless both names are non-null and differ."""
    return when(old_name != new_name, concat(lit(RENAME_TAG_PREFIX), old_name))


def name_problems(name: Column) -> Column:
    """Return an array of naming convention violation codes, empty for a valid name."""
    source, medium, utm_name = utm_triple(name)
    has_triple = has_utm(name)
    checks = {
        "no_name": name.isNull() | (name == ""),
        "no_utm": (name != "") & ~has_triple,
        "empty_utm_part": has_triple
        & array_contains(array(source, medium, utm_name), ""),
        "padded_ab_name": utm_name.rlike(r"(\A|,) | (,|\z)"),
        "bad_date_prefix": name.rlike(r"\A\p{Nd}{6}") & one_off_date(name).isNull(),
    }
    return array_compact(
        array(*(when(failed, code) for code, failed in checks.items()))
    )
