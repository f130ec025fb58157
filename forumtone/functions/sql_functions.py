"""SQL session functions for cleaning text from plain SQL.

``sanitize(text)`` returns ``struct<parsed, unigrams, bigrams, trigrams>``
and ``connect_all_string(forms)`` joins such a struct into the feature terms
(unigrams, then bigrams, then trigrams).  Both are SQL functions whose bodies
are the native cleaning expressions, so Catalyst inlines them into the plan;
no Python runs per row.  NULL in gives NULL out.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from forumtone.functions import text as T

FORMS_TYPE = "STRUCT<parsed: STRING, unigrams: ARRAY<STRING>, bigrams: ARRAY<STRING>, trigrams: ARRAY<STRING>>"


def register_text_functions(spark: SparkSession, mapping: str) -> None:
    """Create (or replace) the two temporary functions in this session."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION sanitize(text STRING) RETURNS {FORMS_TYPE} "
        f"RETURN {T.forms_struct_sql('text', mapping)}"
    )
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION connect_all_string(forms {FORMS_TYPE}) RETURNS ARRAY<STRING> "
        "RETURN transform(array(forms), cf -> concat(cf.unigrams, cf.bigrams, cf.trigrams))[0]"
    )
