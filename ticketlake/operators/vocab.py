"""Vocabulary lookups drawn from the lexicon reference table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.schemas import PRIORITY_LEVELS


def lexicon_kind(lexicon: DataFrame, kind: str) -> DataFrame:
    """Lexicon rows of one kind."""
    return lexicon.filter(F.col("kind") == kind)


def alias_map(lexicon: DataFrame, kind: str) -> DataFrame:
    """(term, label) for an alias kind, one label per term.

    A term listed twice keeps its smallest label, so a lookup never multiplies
    the rows it is joined to.
    """
    return (
        lexicon_kind(lexicon, kind)
        .groupBy("term")
        .agg(F.min("label").alias("label"))
    )


def priority_level(name: Column) -> Column:
    """Level of a canonical priority name: Critical 1 up to Very Low 5."""
    level = F.lit(None).cast("int")
    for pname, lvl in reversed(PRIORITY_LEVELS):
        level = F.when(name == pname, F.lit(lvl)).otherwise(level)
    return level
