"""User profiles: searching and flattening nested columns, PII masking and data quality checks."""

import logging
import secrets
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    coalesce,
    col,
    explode,
    lit,
    map_contains_key,
    trim,
    when,
)

from millrace.functions.masks import Mask, keep_first_character, hmac_mask, redact
from millrace.operators import nested
from millrace.operators.quality import (
    count_quality_failures,
    mask_columns,
    split_by_quality,
)
from millrace.sources.commits import CommitLog
from millrace.sources.literals import create_literal_dataframe
from millrace.sources.tables import read_table
from millrace.workspace import create_scratch_directory, get_shared_directory

MASKING_SECRET_SETTING = "spark.millrace.masking.secret"

log = logging.getLogger(__name__)


def profile_rules() -> dict[str, Column]:
    """Return the profile validation rules. Age and email are nullable; username is required."""
    return {
        "age_range": col("age").between(0, 120),
        "email_shape": col("email").rlike(r"^[^@\s]+@[^@\s]+\z"),
        "username_present": coalesce(trim("username"), lit("")) != "",
    }


def profile_masks(secret: str) -> dict[str, Mask]:
    """Map each sensitive profile column to its masking function."""
    return {
        "username": keep_first_character,
        "email": hmac_mask(secret),
        "addr.street": redact,
    }


def search_profiles(profiles: DataFrame, predicates: Mapping[str, Column]) -> DataFrame:
    """Evaluate named predicates in one scan and return a (``search``, ``user_id``) row per match."""
    matches = array_compact(
        array(*(when(predicate, name) for name, predicate in predicates.items()))
    )
    return profiles.select(explode(matches).alias("search"), "user_id")


def profile_collection_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users by list element, set element, map key and nested struct field."""
    predicates = {
        "hobby": array_contains("hobbies", "coding"),
        "tag": array_contains("tags", "tech"),
        "metadata_key": map_contains_key("metadata", "version"),
        "phone": array_contains("phones.kind", "mobile"),
    }
    return search_profiles(read_table(spark, data_dir, "user_profiles"), predicates)


def profile_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested profile columns into one row per entry."""
    entries_by_column = {
        "hobbies": nested.list_entries(col("hobbies")),
        "tags": nested.list_entries(nested.as_set(col("tags"))),
        "metadata": nested.map_entries(col("metadata")),
        "phones": nested.pair_entries(col("phones"), "kind", "digits"),
        "addr": nested.record_entries(col("addr"), ["street", "city", "zip"]),
    }
    profiles = read_table(spark, data_dir, "user_profiles")
    return nested.flatten_entries(profiles, ["user_id"], entries_by_column)


def masking_secret(spark: SparkSession) -> str:
    """Return the configured secret, or a random one generated once in the shared directory."""
    if secret := spark.conf.get(MASKING_SECRET_SETTING, ""):
        return secret
    commit_log = CommitLog(
        spark, f"{get_shared_directory(spark)}/millrace_masking_secret"
    )
    if not commit_log.has(0):
        log.warning(
            "%s is not set, so keep %s private", MASKING_SECRET_SETTING, commit_log.path
        )
        commit_log.write(
            create_literal_dataframe(
                spark, [(secrets.token_hex(32),)], "secret string"
            ),
            0,
        )
    return commit_log.read([0]).first().secret


def profile_masking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask profile PII for publication. Emails are tokenized with the session's masking secret."""
    secret = masking_secret(spark)
    masked = mask_columns(
        read_table(spark, data_dir, "user_profiles"), profile_masks(secret)
    )
    return masked.select(
        "user_id",
        col("username").alias("username_masked"),
        col("email").alias("email_token"),
        col("addr.street").alias("street_masked"),
        "country",
    )


def profile_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split profiles into valid and quarantined rows, and return each row's validation result."""
    path = f"{create_scratch_directory(spark, 'profile_checks')}/profiles"
    report = split_by_quality(
        read_table(spark, data_dir, "user_profiles"), profile_rules(), path
    )
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return report.rows.select("user_id", failed_rules, "is_valid")


def profile_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per profile column and violations per rule, without writing any output."""
    return count_quality_failures(
        read_table(spark, data_dir, "user_profiles"), profile_rules()
    )
