"""Participant extracts for downstream users: pagination, sampling, codes and redacted views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravida.functions.clinical import has_gdm, is_flag_set
from gravida.functions.seeded import seeded_hash, pad_with_random_digits
from gravida.operators.json_members import with_json_members
from gravida.operators.ordered import page, with_row_number
from gravida.sources.schemas import CHANGE_FEED, PARTICIPANT_ID
from gravida.sources.tables import Folders, read_table
from gravida.sources.views import View

# List columns explicitly so that new demographics columns are not exposed by accident.
RESTRICTED_EXTRACT = View(
    "restricted_extract",
    """
    SELECT participant_id, age_above_30, height_m, bmi_kgm2_v1, smoking, alcohol_intake,
           family_history, highrisk, medications, nutritional_counselling
    FROM {demographics}
    ORDER BY participant_id
    LIMIT 100
    """,
)


def restricted_extract(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return the ``restricted_extract`` view: the first 100 participants, without ethnicity.

    This is redaction only. Use storage permissions to restrict access to the underlying table.
    """
    return RESTRICTED_EXTRACT.open(spark, data_dir)


def last_participant(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return the most recently enrolled participant. Ids increase in enrolment order."""
    return (
        read_table(spark, data_dir, "demographics")
        .orderBy(F.desc(PARTICIPANT_ID))
        .limit(1)
    )


def participant_id_range(
    spark: SparkSession, data_dir: Folders, *, low: int = 100, high: int = 200
) -> DataFrame:
    """Return the participant ids between ``low`` and ``high`` inclusive, in ascending order."""
    ids = read_table(spark, data_dir, "demographics").select(PARTICIPANT_ID)
    return ids.filter(F.col(PARTICIPANT_ID).between(low, high)).orderBy(PARTICIPANT_ID)


def participant_page(
    spark: SparkSession, data_dir: Folders, *, size: int = 100, offset: int = 200
) -> DataFrame:
    """Return a page of the cohort by ascending BMI. The id breaks ties, so pages never overlap."""
    columns = [PARTICIPANT_ID, "ethnicity", "bmi_kgm2_v1"]
    cohort = read_table(spark, data_dir, "demographics").select(*columns)
    page_df = page(
        cohort,
        ["bmi_kgm2_v1", PARTICIPANT_ID],
        "row_position",
        size=size,
        offset=offset,
    )
    return page_df.select("row_position", *columns)


def odd_position_rows(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return odd-numbered rows in id order: a 50% systematic sample unaffected by id gaps."""
    cohort = read_table(spark, data_dir, "demographics")
    numbered = with_row_number(cohort, [PARTICIPANT_ID], "odd_row_number")
    return numbered.filter(F.col("odd_row_number") % 2 == 1)


def random_high_risk_sample(
    spark: SparkSession, data_dir: Folders, *, size: int = 10, seed: int = 0
) -> DataFrame:
    """Sample high-risk participants uniformly. Each seed gives an independent sample."""
    eligible = read_table(spark, data_dir, "demographics").filter(
        is_flag_set("highrisk")
    )
    return _sample_participants(eligible, size, seed)


def random_gdm_sample(
    spark: SparkSession, data_dir: Folders, *, size: int = 10, seed: int = 0
) -> DataFrame:
    """Sample GDM patients uniformly for spot checks. Each seed gives an independent sample."""
    patients = read_table(spark, data_dir, "glucose_tests").filter(has_gdm())
    cohort = read_table(spark, data_dir, "demographics")
    return _sample_participants(
        cohort.join(patients, PARTICIPANT_ID, "left_semi"), size, seed
    )


def participant_codes(
    spark: SparkSession, data_dir: Folders, *, width: int = 16, seed: int = 0
) -> DataFrame:
    """Generate fixed-width codes for enrolled participants by padding each id with random digits.

    Ids found only in the change feed, and ids below 1, get a null code. Codes start with the id, so
    they are not anonymous, and codes for different ids can collide.
    """
    enrolled_ids = read_table(spark, data_dir, "demographics").select(PARTICIPANT_ID)
    change_feed_ids = (
        read_table(spark, data_dir, CHANGE_FEED).select(PARTICIPANT_ID).dropna()
    )
    all_ids = (
        enrolled_ids.withColumn("is_enrolled", F.lit(True))
        .unionByName(change_feed_ids.withColumn("is_enrolled", F.lit(False)))
        .groupBy(PARTICIPANT_ID)
        .agg(F.bool_or("is_enrolled").alias("is_enrolled"))
    )
    has_code = F.col("is_enrolled") & (F.col(PARTICIPANT_ID) > 0)
    code = F.when(has_code, pad_with_random_digits(PARTICIPANT_ID, seed, width))
    padding_length = F.length("generated_code") - F.length(
        F.col(PARTICIPANT_ID).cast("string")
    )
    codes = all_ids.select(PARTICIPANT_ID, code.alias("generated_code"))
    return codes.withColumn("characters_added", F.zeroifnull(padding_length))


def intake_json_fields(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Extract the name (as JSON) and the city (as plain text) from each JSON intake record.

    Both fields are null if any part of the record is malformed JSON.
    """
    records = with_json_members(
        read_table(spark, data_dir, "screening"),
        "info",
        as_json={"participant_name": "name"},
        as_text={"city_name": "address.city"},
    )
    return records.select(PARTICIPANT_ID, "participant_name", "city_name")


def _sample_participants(participants: DataFrame, size: int, seed: int) -> DataFrame:
    sampled = participants.orderBy(seeded_hash(PARTICIPANT_ID, seed, "sample")).limit(
        size
    )
    return sampled.select(PARTICIPANT_ID, "ethnicity", "age_above_30", "highrisk")
