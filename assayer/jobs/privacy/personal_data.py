"""PII detection and anonymization for technician notes, documents and stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    lit,
    nullif,
    size,
    sort_array,
    when,
)

from assayer import apply_checks, check_and_save, checks, rule
from assayer.functions.columns import array_join_or_null
from assayer.functions.pii import (
    DEFAULT_THRESHOLD,
    EMAIL_ADDRESS,
    PHONE_NUMBER,
    select_recognizers,
)
from assayer.jobs.common import (
    load_packaged_rules,
    read_table,
    read_tables,
    build_split_config,
    build_batch_input,
    summarize_row_routing,
)
from assayer.operators.feeds import union_all
from assayer.plans.results import failed_rule_names, has_errors
from assayer.privacy.known_names import find_mentions, build_gazetteer_entries
from assayer.privacy.name_cues import LOCATION, PERSON
from assayer.privacy.named_entities import EntityModel
from assayer.privacy.patterns import (
    anonymize,
    anonymize_written_numbers,
    list_findings,
    scan_columns,
)
from assayer.runtime import fixed_inputs, spread
from assayer.sources.workspace import Workspace

NOTE_KEY = "maintenance_id"
NOTE = "technician_note"
TABLES_WITH_TEXT = (
    "user_accounts",
    "maintenance_records",
    "documents",
    "conversations",
)


def pii_quarantine(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Quarantine notes containing an email address or phone number, and return the PII counts per note."""
    config = build_split_config(
        workspace or Workspace(spark),
        "notes",
        build_batch_input(data_dir, "maintenance_records"),
    )
    saved = check_and_save(spark, config, load_packaged_rules("notes_privacy"))

    recognizers = {"email_count": EMAIL_ADDRESS, "phone_count": PHONE_NUMBER}
    quarantined_df = saved.quarantine.withColumns(
        {name: recognizer.count(col(NOTE)) for name, recognizer in recognizers.items()}
    )
    records_df = union_all([quarantined_df, saved.output.select(NOTE_KEY)]).fillna(
        0, list(recognizers)
    )
    entity_types = concat_ws(
        ",",
        *(
            when(col(name) > 0, recognizer.entity_type)
            for name, recognizer in recognizers.items()
        ),
    )
    return records_df.select(
        NOTE_KEY,
        *recognizers,
        nullif(entity_types, lit("")).alias("entity_types"),
        *failed_rule_names(),
        has_errors().alias("quarantined"),
    ).drop("warnings")


def pii_everyday_formats(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Quarantine handover notes containing an email address or numeric PII in any common format.

    Also writes a masked copy of all notes and returns it with the count and types of the masked entities.
    """
    workspace = workspace or Workspace(spark)
    config = build_split_config(
        workspace, "shift_notes", build_batch_input(data_dir, "shift_notes")
    )
    check_and_save(spark, config, load_packaged_rules("handover_privacy"))

    notes_df = read_table(spark, data_dir, "shift_notes").select(
        "note_id", col("note_text").alias("masked_text")
    )
    return workspace.store(
        "masked_notes", anonymize_written_numbers(notes_df, "masked_text", "replaced")
    ).select(
        "note_id",
        "masked_text",
        size("replaced").alias("findings"),
        array_join_or_null(sort_array(array_distinct("replaced"))).alias(
            "entity_types"
        ),
        (size("replaced") > 0).alias("quarantined"),
    )


def pii_people_and_places(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Quarantine handover notes that name a person and warn on locations, without a reference table or model."""
    config = build_split_config(
        workspace or Workspace(spark),
        "shift_notes",
        build_batch_input(data_dir, "shift_notes"),
    )
    saved = check_and_save(
        spark, config, load_packaged_rules("handover_names"), transform=spread
    )
    return summarize_row_routing(saved, "note_id", "in_output", "in_quarantine")


def pii_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every email address, phone number, IP address and card number in the notes, with its position."""
    return list_findings(
        read_table(spark, data_dir, "maintenance_records"),
        NOTE_KEY,
        NOTE,
        select_recognizers(),
    )


@fixed_inputs()
def pii_known_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each note's mentions of account holders' full names (two words) and cities (one or two words)."""
    accounts_df = read_table(spark, data_dir, "user_accounts")
    names_df = build_gazetteer_entries(
        accounts_df, "full_name", PERSON, min_words=2, max_words=2
    )
    cities_df = build_gazetteer_entries(accounts_df, "city", LOCATION, max_words=2)
    return find_mentions(
        read_table(spark, data_dir, "maintenance_records"),
        NOTE_KEY,
        NOTE,
        names_df.union(cities_df),
    )


def pii_names_quarantine(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Quarantine notes that name an account holder, and warn on notes that mention an account holder's city."""
    reference_tables = {"user_accounts": build_batch_input(data_dir, "user_accounts")}
    input_config = build_batch_input(data_dir, "maintenance_records")
    config = build_split_config(
        workspace or Workspace(spark),
        "notes",
        input_config,
        reference_tables=reference_tables,
    )
    saved = check_and_save(spark, config, load_packaged_rules("notes_names"))
    return summarize_row_routing(saved, NOTE_KEY, "in_output", "in_quarantine")


@fixed_inputs()
def pii_named_entity_model(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    language: str = "en",
    threshold: float = DEFAULT_THRESHOLD,
    model: EntityModel | None = None,
) -> DataFrame:
    """Flag notes that name a person or location, including names not found in any reference table.

    If ``model`` is omitted, one is trained on the notes using the cue words for ``language`` and saved to the workspace.
    """
    notes_df = read_table(spark, data_dir, "maintenance_records")
    if model is None:
        trained_model = EntityModel.train(notes_df, NOTE, language)
        model = EntityModel(
            (workspace or Workspace(spark)).store("entity_model", trained_model.counts),
            trained_model.language,
        )

    no_entities_rule = rule(
        checks.does_not_name_entities,
        NOTE,
        "model",
        language=model.language,
        threshold=threshold,
        report_as="found",
    )
    return apply_checks(
        notes_df, [no_entities_rule], ref_dfs={"model": model.counts}
    ).select(
        NOTE_KEY,
        *(
            col("found")[entity_type].alias(f"{entity_type.lower()}_confidence")
            for entity_type in (PERSON, LOCATION)
        ),
        has_errors().alias("flagged"),
    )


def pii_anonymize(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Write the documents with email addresses and phone numbers masked. The original text is not copied."""
    docs_df = read_table(spark, data_dir, "documents").select(
        "doc_id", col("text").alias("clean_text")
    )
    anonymized_df = anonymize(
        docs_df,
        "clean_text",
        {"emails_replaced": EMAIL_ADDRESS, "phones_replaced": PHONE_NUMBER},
    )
    return (workspace or Workspace(spark)).store("documents", anonymized_df)


def pii_column_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the text columns of `TABLES_WITH_TEXT` for email addresses and phone numbers."""
    tables = read_tables(spark, data_dir, TABLES_WITH_TEXT)
    return scan_columns(
        tables, {"email_rows": EMAIL_ADDRESS, "phone_rows": PHONE_NUMBER}
    )
