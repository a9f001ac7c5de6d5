"""Coverage checks for the weather classification rules: keyword hits and unmatched descriptions."""

from functools import reduce
from operator import add, or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from skysift.functions.conditions import RULES, Rules, classify, match_keywords
from skysift.functions.parsing import ascii_lower, has_text, named
from skysift.operators.frames import aggregate_to_rows, with_columns_no_pushdown
from skysift.schema import CONDITION, DESCRIPTION
from skysift.sources import storage


def find_unmatched_descriptions(
    readings_df: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Return each unmatched description, lowercased, with its row count, city count and share."""
    description = col(DESCRIPTION)
    unmatched_df = storage.checkpoint(
        with_columns_no_pushdown(readings_df, {CONDITION: classify(description, rules)})
        .filter(has_text(description) & col(CONDITION).isNull())
        .groupBy(ascii_lower(description).alias("wording"))
        .agg(count("*").alias("n"), count_distinct("city").alias("n_cities"))
    )
    return unmatched_df.withColumn(
        "share", col("n") / unmatched_df.agg(F.sum("n")).scalar()
    )


def count_rule_hits(readings_df: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Count the rows whose description contains each keyword.

    Also counts the matches overridden by a higher-priority class (``n_overridden``) and the
    rows where the keyword is the only match (``n_alone``).
    """
    hits = match_keywords(col(DESCRIPTION), rules)
    n_hits = reduce(add, (named(keyword).cast("int") for keyword in hits))
    aggregates = {}
    is_overridden = lit(False)
    for class_name, keywords in rules.items():
        for keyword in keywords:
            aggregates[keyword] = [
                lit(class_name).alias(CONDITION),
                count_if(named(keyword)).alias("n_matched"),
                count_if(named(keyword) & is_overridden).alias("n_overridden"),
                count_if(named(keyword) & (col("_hits") == 1)).alias("n_alone"),
            ]
        is_overridden = reduce(or_, map(named, keywords), is_overridden)
    flags_df = readings_df.select(
        *(hit.alias(keyword) for keyword, hit in hits.items())
    )
    return aggregate_to_rows(
        flags_df.withColumn("_hits", n_hits), [], "keyword", aggregates
    )
