"""Masking policy: which record field is masked, and how.

A policy is a short list of rules, read from a configuration table or given in
code. It is applied as one projection of built-in expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from caretrail.functions.masks import mask_constant, mask_digits, mask_hash, mask_null
from caretrail.schema import RAW_FIELDS

MASK_KINDS = ("HASH", "CONSTANT", "NULL", "DIGITS")
MASK_TOKEN = "***MASKED***"


@dataclass(frozen=True)
class MaskRule:
    column: str
    kind: str
    arg: str | None = None

    def __post_init__(self) -> None:
        if self.kind not in MASK_KINDS:
            raise ValueError(f"unknown mask kind {self.kind!r} for {self.column}")
        if self.kind in ("CONSTANT", "DIGITS") and self.arg is None:
            raise ValueError(f"mask kind {self.kind} of {self.column} needs an argument")


# The default policy of the clean layer: hash the id, replace names and mail, drop the
# birth date and blank out the digits of the phone number.
DEFAULT_POLICY = (
    MaskRule("patient_id", "HASH"),
    MaskRule("first_name", "CONSTANT", MASK_TOKEN),
    MaskRule("last_name", "CONSTANT", MASK_TOKEN),
    MaskRule("date_of_birth", "NULL"),
    MaskRule("contact_number", "DIGITS", "*"),
    MaskRule("email", "CONSTANT", MASK_TOKEN),
)


def read_mask_policy(spark, path: str) -> tuple[MaskRule, ...]:
    """Rules from a policy table ``(column_name, mask_kind, mask_arg)``.

    The table is configuration: at most one row per record field, checked before
    it is brought to the driver.
    """
    table = spark.read.parquet(path).select("column_name", "mask_kind", "mask_arg")
    rows = table.limit(len(RAW_FIELDS) + 1).collect()
    if len(rows) > len(RAW_FIELDS):
        raise ValueError("mask policy has more rules than the record has fields")
    rules = tuple(MaskRule(r.column_name, r.mask_kind, r.mask_arg) for r in rows)
    names = [r.column for r in rules]
    if len(set(names)) != len(names):
        raise ValueError("mask policy names a column twice")
    unknown = sorted(set(names) - set(RAW_FIELDS))
    if unknown:
        raise ValueError(f"mask policy names unknown columns: {unknown}")
    return rules


def mask_expression(rule: MaskRule, df: DataFrame, salt: str | None = None) -> Column:
    if rule.kind == "HASH":
        return mask_hash(rule.column, salt)
    if rule.kind == "CONSTANT":
        return mask_constant(rule.arg)
    if rule.kind == "NULL":
        return mask_null(df.schema[rule.column].dataType)
    return mask_digits(rule.column, rule.arg)


def apply_mask_policy(
    df: DataFrame, rules: Sequence[MaskRule] = DEFAULT_POLICY, salt: str | None = None
) -> DataFrame:
    """Mask every field a rule names, in place; other columns are unchanged.

    With ``salt``, HASH rules use a keyed hash instead of plain SHA-256.
    """
    return df.withColumns({r.column: mask_expression(r, df, salt) for r in rules})


def masked_columns(rules: Sequence[MaskRule]) -> list[str]:
    return sorted(r.column for r in rules)
