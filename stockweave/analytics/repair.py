"""Propose corrections for rejected records so they can be reimported.

A rule applies only when the intended value is unambiguous: ``12,50`` uses a decimal comma, while
the comma in ``1,250`` could also be a thousands separator, so it is left for manual review. Every
proposed value must pass the same validation that rejected the original.
"""

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    concat,
    forall,
    get,
    isnotnull,
    lit,
    posexplode_outer,
    regexp_replace,
    rlike,
    size,
    struct,
    transform,
    when,
)

from stockweave.feeds import ENTRY_QUANTITY, Feed
from stockweave.functions import fields
from stockweave.functions.text import is_missing, strip
from stockweave.operators.validation import (
    validate_records,
    is_complete_entry,
    is_valid,
)


@dataclass(frozen=True)
class RepairRule:
    """A rule that replaces ``pattern`` in values that have the error ``code`` and match the ``shape`` regex."""

    name: str
    code: str
    shape: str
    pattern: str
    replacement: str


_UNIT_SUFFIX_PATTERN = r"(?iuU)\s*(?:руб\.?|р\.?|₽|rub|шт\.?|pcs\.?)$"
_DAY_FIRST_DATE_PATTERN = r"^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})(?![0-9])"
_YEAR_FIRST_DATE_PATTERN = r"^([0-9]{4})[/.]([0-9]{1,2})[/.]([0-9]{1,2})(?![0-9])"
_SINGLE_DIGIT_PATTERN = r"-([0-9])(?![0-9:])"
_TRUE_PATTERN = r"(?iu)^(?:1|t|y|yes|да|истина)$"
_FALSE_PATTERN = r"(?iu)^(?:0|f|n|no|нет|ложь)$"

# Rules are applied in order; a value may need more than one.
REPAIR_RULES = (
    RepairRule(
        "unit_suffix",
        fields.INVALID_DECIMAL,
        _UNIT_SUFFIX_PATTERN,
        _UNIT_SUFFIX_PATTERN,
        "",
    ),
    RepairRule(
        "spaced_thousands",
        fields.INVALID_DECIMAL,
        r"(?U)^[+-]?[0-9]{1,3}(?:[\s'_][0-9]{3})++(?:[.,][0-9]*)?$",
        r"(?U)[\s'_]",
        "",
    ),
    RepairRule(
        "comma_thousands",
        fields.INVALID_DECIMAL,
        r"^[+-]?[0-9]{1,3}(?:(?:,[0-9]{3})++\.[0-9]*|(?:,[0-9]{3}){2,}+)$",
        ",",
        "",
    ),
    RepairRule(
        "decimal_comma",
        fields.INVALID_DECIMAL,
        r"^[+-]?+(?![1-9][0-9]{0,2},[0-9]{3}$)[0-9]+,[0-9]+$",
        ",",
        ".",
    ),
    RepairRule(
        "day_first",
        fields.INVALID_DATE,
        _DAY_FIRST_DATE_PATTERN,
        _DAY_FIRST_DATE_PATTERN,
        "$3-$2-$1",
    ),
    RepairRule(
        "date_separators",
        fields.INVALID_DATE,
        _YEAR_FIRST_DATE_PATTERN,
        _YEAR_FIRST_DATE_PATTERN,
        "$1-$2-$3",
    ),
    RepairRule(
        "zero_padding",
        fields.INVALID_DATE,
        _SINGLE_DIGIT_PATTERN,
        _SINGLE_DIGIT_PATTERN,
        "-0$1",
    ),
    RepairRule(
        "word_for_true", fields.INVALID_BOOLEAN, _TRUE_PATTERN, _TRUE_PATTERN, "true"
    ),
    RepairRule(
        "word_for_false",
        fields.INVALID_BOOLEAN,
        _FALSE_PATTERN,
        _FALSE_PATTERN,
        "false",
    ),
)

_REPAIR_TYPE = "struct<code:string,text:string,rules:array<string>>"
_VALIDATORS_BY_ERROR_CODE = {
    fields.INVALID_DECIMAL: ENTRY_QUANTITY,
    fields.INVALID_DATE: fields.OptionalDate("proposed_value"),
    fields.INVALID_BOOLEAN: fields.Boolean("proposed_value"),
}


def record_faults(records: DataFrame, feed: Feed) -> DataFrame:
    """Return rejected records with all their errors in ``faults``; the import reports only the first."""

    def validate_field(field: fields.Field, entry_no: Column, raw: Column) -> Column:
        return struct(
            entry_no.alias("entry_no"),
            lit(field.name).alias("field_name"),
            field.error(raw).alias("error_code"),
            raw.alias("raw_value"),
        )

    def validate_entry(entry: Column, index: Column) -> Column:
        return when(
            is_complete_entry(entry),
            validate_field(ENTRY_QUANTITY, index + 1, entry.quantity),
        )

    raw = col("raw")
    results = array(
        *(validate_field(field, lit(0), raw[field.name]) for field in feed.fields)
    )
    if feed.nested:
        results = concat(
            results, transform(coalesce(raw.stocks, array()), validate_entry)
        )
    return (
        validate_records(records, feed)
        .filter(~is_valid())
        .select(
            lit(feed.name).alias("feed"),
            "line_id",
            "delivery_id",
            F.filter(results, lambda result: result.error_code.isNotNull()).alias(
                "faults"
            ),
        )
    )


def propose_repairs(rejected_records: DataFrame) -> DataFrame:
    """Return one row per error from :func:`record_faults`, with a ``proposed_value`` if one is available.

    ``rules`` lists the rules applied. A record is ``recoverable`` if every error has a proposed value.
    """

    def apply_rule(repair: Column, rule: Column) -> Column:
        rule_matches = (rule.code == repair.code) & rlike(repair.text, rule.shape)
        text = regexp_replace(repair.text, rule.pattern, rule.replacement)
        repaired = struct(repair.code, text, array_append(repair.rules, rule["name"]))
        return when(rule_matches, repaired.cast(_REPAIR_TYPE)).otherwise(repair)

    def validate_repair(repair: Column) -> Column:
        error = coalesce(
            *(
                when(repair.code == c, f.error(repair.text))
                for c, f in _VALIDATORS_BY_ERROR_CODE.items()
            )
        )
        is_valid_repair = (
            (size(repair.rules) > 0) & ~is_missing(repair.text) & error.isNull()
        )
        return when(is_valid_repair, repair)

    def propose_repair(error: Column) -> Column:
        initial_state = struct(error.error_code, strip(error.raw_value), array()).cast(
            _REPAIR_TYPE
        )
        return aggregate(rules, initial_state, apply_rule, validate_repair)

    rules = array(
        *(
            struct(*(lit(v).alias(k) for k, v in asdict(r).items()))
            for r in REPAIR_RULES
        )
    )
    repair = get("repairs", col("position"))
    return (
        rejected_records.withColumn("repairs", transform("faults", propose_repair))
        .withColumn("recoverable", forall("repairs", isnotnull))
        .select("*", posexplode_outer("faults").alias("position", "fault"))
        .select(
            "feed",
            "line_id",
            "delivery_id",
            "fault.*",
            repair.text.alias("proposed_value"),
            array_join(repair.rules, ",").alias("rules"),
            "recoverable",
        )
    )
