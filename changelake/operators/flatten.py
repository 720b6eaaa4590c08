"""Flattening nested user documents into the 21 users columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.functions.columns import street_address
from changelake.schemas import (
    REQUIRED_DOC_STRUCTS,
    STREET_NAME_PATH,
    STREET_NUMBER_PATH,
    USER_COLUMNS,
    USER_DOC_PATHS,
)


def flat_user_columns(mapping: Mapping[str, str] = USER_DOC_PATHS) -> list[Column]:
    """Column expressions for the users columns of a nested (struct) document."""
    out = []
    for name in USER_COLUMNS:
        if name == "street":
            out.append(street_address(F.col(STREET_NUMBER_PATH), F.col(STREET_NAME_PATH)).alias(name))
        else:
            out.append(F.col(mapping[name]).cast("string").alias(name))
    return out


def flatten_records(df: DataFrame, keep: Sequence[str] = (),
                    mapping: Mapping[str, str] = USER_DOC_PATHS) -> DataFrame:
    """Map nested documents to ``keep`` plus the 21 flat users columns; drop everything else.

    A NULL struct gives NULL for its fields; street is NULL if its number or
    name is NULL. One ``select``: no shuffle, pruned to the paths read.
    """
    return df.select(*keep, *flat_user_columns(mapping))


def absent_structs(structs: Sequence[str] = REQUIRED_DOC_STRUCTS) -> Column:
    """Names of the required structs that are NULL in a landed document."""
    flags = F.array(*(F.when(F.col(s).isNull(), F.lit(s)) for s in structs))
    return F.filter(flags, lambda x: x.isNotNull())
