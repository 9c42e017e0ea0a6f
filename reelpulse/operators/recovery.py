"""Views rescued from the quarantine: the record key or the catalog supplies what the payload lost."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from reelpulse import schemas
from reelpulse.functions.strict_json import MISSING, TYPE, with_typed_fields

INTEGER_TEXT = r"\A(0|-?[1-9][0-9]{0,18})\z"  # as a producer writes an id


def recovered_views(rejects: DataFrame, movies: DataFrame) -> DataFrame:
    """Rejected view records that can be typed after all, with the columns of views.

    Only payloads that are whole objects with a view category qualify.  The id is the
    payload's, else the record key's; the title is the payload's, else that of the
    catalog's last line with this id.  Rejects for which either is not found give no row.
    """
    whole = rejects.where(F.col("reason").isin(MISSING, TYPE))
    typed = with_typed_fields(whole, "value", schemas.VIEW_FIELDS).where(F.col("view_category").isNotNull())
    from_key = F.when(F.col("key").rlike(INTEGER_TEXT), F.expr("try_cast(key AS bigint)"))
    found = typed.withColumn("_id", F.coalesce("_id", from_key)).where(F.col("_id").isNotNull())
    titles = movies.groupBy("_id").agg(F.max_by("title", "line_no").alias("catalog_title"))
    return (found.join(titles, "_id", "left").withColumn("title", F.coalesce("title", "catalog_title"))
            .where(F.col("title").isNotNull()).select(schemas.VIEW.names))
