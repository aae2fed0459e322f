"""Precision and recall tests for person and location detection. All sentences are synthetic and hand-labelled."""

from __future__ import annotations

import pytest
import yaml

from assayer import checks, rule
from assayer.jobs.common import read_table
from assayer.jobs.privacy.personal_data import pii_people_and_places
from assayer.privacy.known_names import find_mentions, build_gazetteer_entries
from assayer.privacy.name_cues import LOCATION, PERSON
from assayer.privacy.named_entities import EntityModel
from tests.support import column, get_errors_by_key, create_indexed_df, get_sample_dir

# Development set: these examples were used to choose the detection cues.
BASIC_EXAMPLES = {
    "John Smith replaced the pump.": PERSON,
    "Handed the keys to Maria Garcia.": PERSON,
    "Shipped to Berlin yesterday.": LOCATION,
    "Sealed with Loctite": None,
    "Replaced by Monday": None,
    "Had a call from Goods Inward.": None,
    "The next one is due in March": None,
}
# Held-out set, written after the cues were chosen. Use it for evaluation only, never for tuning.
HELD_OUT_EXAMPLES = {
    **dict.fromkeys(
        [
            "Ngozi Okafor recalibrated the scale before lunch.",
            "The spare key is with Tomasz Wiśniewski.",
            "Please forward the invoice to Ms Haddad.",
            "Yesterday Liam O'Sullivan locked the cage.",
            "Thanks, and tell Ingrid that the belt is in.",
            "Night cover: Kwame Mensah.",
            "Dr. Nakamura wants the readings by noon.",
            "Anne-Sophie Delacroix is on leave until June.",
            "We borrowed Dmitri Volkov's van.",
            "The fault was reported by Fitzgerald.",
            "R. Gupta countersigned the log.",
            "Lunch with Peter was cancelled.",
            "Joost van der Meer brings the gaskets.",
            "Kowalski said the noise has stopped.",
            "Give the old drill to Siobhan.",
            "Hot work permit held by Juan Carlos Ruiz.",
            "Esperanza Quispe and her trainee cleaned up.",
            "I could not reach Abernathy today.",
            "Our contact there is Mei Ling Tan.",
            "The inspector, Oyelaran, found no leaks.",
        ],
        PERSON,
    ),
    **dict.fromkeys(
        [
            "The container is still in Rotterdam.",
            "Our Leipzig warehouse has six left.",
            "The van broke down near Harrogate.",
            "They drove to Ljubljana for the fair.",
            "Parts come from San Antonio next week.",
            "Snow has closed the road to Edinburgh.",
            "The new line is being built in Vietnam.",
            "It went via Antwerp this time.",
            "Training is in New Orleans this year.",
            "Tokyo sent the wrong drawings.",
            "He was born in Tbilisi.",
            "The supplier moved to Nashville.",
            "Customs in Gothenburg held the crate.",
            "Flights to Reykjavik are full.",
            "The pump was made in Italy.",
        ],
        LOCATION,
    ),
    **dict.fromkeys(
        [
            "Lubricated with Molykote and tested.",
            "The Siemens drive tripped again.",
            "Sent the figures to Accounting.",
            "Inspection moved to Thursday.",
            "Exported the list from Excel.",
            "Press Manual Reset before starting.",
            "Nothing unusual during October.",
            "The Bosch Rexroth valve sticks.",
            "Escalated to Human Resources.",
            "Replaced both filters. Pressure is steady.",
            "Wrapped the thread in Teflon.",
            "DO NOT OPEN THE GUARD WHILE RUNNING",
            "The PLC lost its program.",
            "Customer Service called twice.",
            "Closed over Easter.",
            "Bearings were ordered by Procurement.",
            "Upgraded to Windows Server last night.",
            "all quiet, floor swept and bins emptied",
            "Topped up with Shell Omala.",
            "Conveyor stopped at noon.",
        ]
    ),
}
DECLARED_RULES = yaml.safe_load("""
- {name: PERSON, check: {function: does_not_contain_pii, arguments: {column: value, entities: [PERSON]}}}
- {name: LOCATION, check: {function: does_not_contain_pii, arguments: {column: value, entities: [LOCATION]}}}
""")


@pytest.mark.parametrize(
    "notes", [None, "maintenance_records.technician_note", "shift_notes.note_text"]
)
def test_unseen_name_detection_meets_precision_and_recall_thresholds(
    spark, workspace, notes
):
    rules = DECLARED_RULES
    ref_dfs = {}
    sentences = [*BASIC_EXAMPLES, *HELD_OUT_EXAMPLES]
    if notes:
        table, text_column = notes.split(".")
        model = EntityModel.train(
            read_table(spark, get_sample_dir("sf0.01"), table), text_column
        )
        ref_dfs = {"model": workspace.store("model", model.counts)}
        rules = [
            rule(
                checks.does_not_name_entities,
                "value",
                "model",
                entities=[entity_type],
                name=entity_type,
            )
            for entity_type in (PERSON, LOCATION)
        ]
    predictions = get_errors_by_key(
        create_indexed_df(spark, "string", [*sentences, "", None]),
        "value",
        rules,
        ref_dfs=ref_dfs,
    )

    assert {
        sentence: predictions.pop(sentence, None) for sentence in BASIC_EXAMPLES
    } == BASIC_EXAMPLES
    true_positives = sum(
        HELD_OUT_EXAMPLES[sentence] == entity_type
        for sentence, entity_type in predictions.items()
    )
    precision = true_positives / len(predictions)
    recall = true_positives / sum(map(bool, HELD_OUT_EXAMPLES.values()))
    assert precision >= 0.85 and recall >= 0.75


def test_pii_people_and_places_detects_known_names_without_gazetteer(spark):
    data_dir = get_sample_dir("sf0.01")
    notes_df, accounts_df = (
        read_table(spark, data_dir, table) for table in ("shift_notes", "user_accounts")
    )
    rows = pii_people_and_places(spark, data_dir).collect()
    for issue_col, gazetteer_args in (
        ("errors", ("full_name", PERSON, 2)),
        ("warnings", ("city", LOCATION)),
    ):
        mentions_df = find_mentions(
            notes_df,
            "note_id",
            "note_text",
            build_gazetteer_entries(accounts_df, *gazetteer_args),
        )
        expected_ids = set(column(mentions_df, "note_id"))
        assert (
            len(expected_ids & {row.note_id for row in rows if row[issue_col]})
            >= 0.85 * len(expected_ids)
            > 0
        )
    assert all(row.in_output == (row.errors is None) for row in rows)
