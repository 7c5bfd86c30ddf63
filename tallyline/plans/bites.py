"""Cleaning of animal-bite case reports: deduplicate, drop incomplete rows, fill unknowns, count gaps.

Empty text counts as missing, like null, because the reports come from a system
that stores empty text and null alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import any_of, is_missing
from ..operators.dedup import keep_first
from ..operators.ordering import desc
from ..operators.reshape import pivot_count, stack_rows, unpivot_present
from ..session import work_dir

FEATURES = ["id", "entry_id", "bite_date", "speciesiddesc", "genderiddesc", "victim_zip", "wherebitteniddesc",
            "dispositioniddesc", "resultsiddesc"]
MANDATORY = ["bite_date", "speciesiddesc", "victim_zip"]
COUNTED = ["speciesiddesc", "breediddesc", "breed", "genderiddesc", "color", "victim_zip", "advissuedyndesc",
           "wherebitteniddesc", "dispositioniddesc", "resultsiddesc", "followupyndesc", "vaccination_yrs", "bite_date"]
IMPUTED = ["genderiddesc", "color", "breed", "breediddesc", "dispositioniddesc", "resultsiddesc", "advissuedyndesc"]
ATTRIBUTES = ["speciesiddesc", "breediddesc", "genderiddesc", "color", "vaccination_yrs", "victim_zip",
              "advissuedyndesc", "wherebitteniddesc", "dispositioniddesc", "resultsiddesc"]
DISPOSITIONS = ["RELEASED", "DIED", "KILLED", "UNKNOWN"]
LATEST_FIRST = [desc("bite_date", "first"), desc("entry_id")]
CLEANED = ["id", "entry_id", "bite_date", "speciesiddesc", "victim_zip", "genderiddesc", "color", "dispositioniddesc",
           "resultsiddesc", "vaccination_yrs"]


def read_bites(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/bite_reports.parquet")


def latest_report(reports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(latest report of each id, every other report). A null bite_date counts as the latest."""
    kept = keep_first(reports, ["id"], LATEST_FIRST)
    removed = reports.join(kept.select("entry_id"), "entry_id", "left_anti").select(*reports.columns)
    return kept, removed


def complete(reports: DataFrame) -> DataFrame:
    return reports.where(~any_of([is_missing(F.col(c)) for c in MANDATORY]))


def fill_unknowns(reports: DataFrame) -> DataFrame:
    filled = {c: F.when(is_missing(F.col(c)), F.lit("UNKNOWN")).otherwise(F.col(c)) for c in IMPUTED}
    filled["vaccination_yrs"] = F.coalesce(F.col("vaccination_yrs"), F.lit(0))
    return reports.withColumns(filled)


def missing_counts(reports: DataFrame) -> DataFrame:
    """(column_name, missing) for each counted column, from a single scan."""
    out = stack_rows(reports, [(c, F.count_if(is_missing(F.col(c)))) for c in COUNTED], "column_name", "missing")
    return out.select("column_name", F.col("missing").cast("long"))


def drop_bite_features(spark: SparkSession, base: str) -> DataFrame:
    return read_bites(spark, base).select(*FEATURES)


def delete_duplicate_bites(spark: SparkSession, base: str) -> DataFrame:
    kept, removed = latest_report(read_bites(spark, base))
    removed.write.mode("overwrite").parquet(work_dir(spark, "bite_duplicates"))
    return kept.select("id", "entry_id", "bite_date", "speciesiddesc", "victim_zip")


def drop_incomplete_bites(spark: SparkSession, base: str) -> DataFrame:
    return complete(read_bites(spark, base)).select("id", "entry_id", "bite_date", "speciesiddesc", "victim_zip")


def bite_null_counts(spark: SparkSession, base: str) -> DataFrame:
    return missing_counts(read_bites(spark, base))


def impute_bite_unknowns(spark: SparkSession, base: str) -> DataFrame:
    return fill_unknowns(read_bites(spark, base)).select("entry_id", "id", *IMPUTED, "vaccination_yrs")


def unpivot_bite_attributes(spark: SparkSession, base: str) -> DataFrame:
    return unpivot_present(read_bites(spark, base), ["entry_id", "id"], ATTRIBUTES)


def bite_species_disposition_pivot(spark: SparkSession, base: str) -> DataFrame:
    return pivot_count(read_bites(spark, base), ["speciesiddesc"], "dispositioniddesc", DISPOSITIONS,
                       [d.lower() for d in DISPOSITIONS])


def run_bite_cleaning(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Back up the raw reports, keep the latest per id, drop incomplete rows, fill unknowns.

    Writes the backup, the removed duplicates, the missing counts before and after,
    and the cleaned table; returns the cleaned table.
    """
    raw.write.mode("overwrite").parquet(f"{out_dir}/backup")
    backup = spark.read.parquet(f"{out_dir}/backup")
    missing_counts(backup).write.mode("overwrite").parquet(f"{out_dir}/missing_before")
    kept, removed = latest_report(backup)
    removed.write.mode("overwrite").parquet(f"{out_dir}/removed_duplicates")
    cleaned = fill_unknowns(complete(kept))
    cleaned.write.mode("overwrite").parquet(f"{out_dir}/cleaned")
    result = spark.read.parquet(f"{out_dir}/cleaned")
    missing_counts(result).write.mode("overwrite").parquet(f"{out_dir}/missing_after")
    return result.select(*CLEANED)


def bite_cleaning_job(spark: SparkSession, base: str) -> DataFrame:
    return run_bite_cleaning(spark, read_bites(spark, base), work_dir(spark, "bite_cleaning_job"))


def _missing_sql(c: str) -> str:
    return f"({c} IS NULL OR CAST({c} AS VARCHAR) = '')"


DROP_FEATURES_SQL = f"SELECT {', '.join(FEATURES)} FROM bite_reports"

LATEST_BITES_SQL = """
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY bite_date DESC NULLS FIRST,
  entry_id DESC) rn FROM bite_reports) WHERE rn = 1
"""

DELETE_DUPLICATES_SQL = f"SELECT id, entry_id, bite_date, speciesiddesc, victim_zip FROM ({LATEST_BITES_SQL})"

DROP_INCOMPLETE_SQL = f"""
SELECT id, entry_id, bite_date, speciesiddesc, victim_zip FROM bite_reports
WHERE NOT ({' OR '.join(_missing_sql(c) for c in MANDATORY)})
"""

NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {_missing_sql(c)}) AS BIGINT) AS missing FROM bite_reports"
    for c in COUNTED)

IMPUTE_SQL = "SELECT entry_id, id, " + ", ".join(
    f"CASE WHEN {_missing_sql(c)} THEN 'UNKNOWN' ELSE {c} END AS {c}" for c in IMPUTED
) + ", coalesce(vaccination_yrs, 0) AS vaccination_yrs FROM bite_reports"

UNPIVOT_SQL = " UNION ALL ".join(
    f"SELECT entry_id, id, '{c}' AS attribute, CAST({c} AS VARCHAR) AS value FROM bite_reports WHERE NOT {_missing_sql(c)}"
    for c in ATTRIBUTES)

DISPOSITION_PIVOT_SQL = "SELECT speciesiddesc, " + ", ".join(
    f"count(*) FILTER (WHERE dispositioniddesc = '{d}') AS {d.lower()}" for d in DISPOSITIONS
) + " FROM bite_reports GROUP BY speciesiddesc"

CLEANING_JOB_SQL = f"""
WITH k AS ({LATEST_BITES_SQL}), c AS (SELECT * FROM k WHERE NOT ({' OR '.join(_missing_sql(x) for x in MANDATORY)}))
SELECT id, entry_id, bite_date, speciesiddesc, victim_zip,
  CASE WHEN {_missing_sql('genderiddesc')} THEN 'UNKNOWN' ELSE genderiddesc END AS genderiddesc,
  CASE WHEN {_missing_sql('color')} THEN 'UNKNOWN' ELSE color END AS color,
  CASE WHEN {_missing_sql('dispositioniddesc')} THEN 'UNKNOWN' ELSE dispositioniddesc END AS dispositioniddesc,
  CASE WHEN {_missing_sql('resultsiddesc')} THEN 'UNKNOWN' ELSE resultsiddesc END AS resultsiddesc,
  coalesce(vaccination_yrs, 0) AS vaccination_yrs
FROM c
"""
