"""Concept maps and vocabulary tables read from small files written by the tests."""

import datetime as dt
import json

from wardflow.sources.landing import load_vocabulary
from wardflow.sources.registry import concept_ids, load_concept_map


def test_concept_map_last_name_wins_and_absent_source_is_empty(spark, tmp_path):
    path = tmp_path / "diagnoses.json"
    # Made up for the test: one label sits under two names.
    path.write_text(json.dumps({
        "hypertension": {"blended": 320128, "mimic4": ["9_4019", "10_I10"], "eicu": []},
        "influenza": {"blended": 4266367, "mimic4": ["10_J101", "9_4019"]},
        "no_labels": {"blended": 5},
    }))
    got = sorted(tuple(r) for r in load_concept_map(spark, str(path), "mimic4").collect())
    assert got == [("mimic4", "10_I10", "hypertension", 320128), ("mimic4", "10_J101", "influenza", 4266367),
                   ("mimic4", "9_4019", "influenza", 4266367)]
    assert load_concept_map(spark, str(path), "hirid").count() == 0
    ids = sorted(tuple(r) for r in concept_ids(spark, str(path)).collect())
    assert ids == [("hypertension", 320128), ("influenza", 4266367), ("no_labels", 5)]


def test_vocabulary_lands_once_with_text_codes_and_dates(spark, tmp_path):
    concept = tmp_path / "CONCEPT.csv"
    # Made-up vocabulary rows; a name holds a double quote and a code has leading zeros.
    concept.write_text("concept_id\tconcept_name\tdomain_id\tvocabulary_id\tconcept_class_id\tstandard_concept\t"
                       "concept_code\tvalid_start_date\tvalid_end_date\tinvalid_reason\n"
                       "1\tTylenol 5\" tab\tDrug\tRxNorm\tBrand Name\t\t00123\t19700101\t20991231\t\n"
                       "2\tacetaminophen\tDrug\tRxNorm\tIngredient\tS\t161\t19700101\t20991231\t\n")
    rel = tmp_path / "CONCEPT_RELATIONSHIP.csv"
    rel.write_text("concept_id_1\tconcept_id_2\trelationship_id\tvalid_start_date\tvalid_end_date\tinvalid_reason\n"
                   "1\t2\tBrand name of\t19700101\t20991231\t\n")
    target = str(tmp_path / "vocab")
    got = load_vocabulary(spark, {"concept": str(concept), "concept_relationship": str(rel)}, target)
    rows = {r["concept_id"]: r for r in got["concept"].collect()}
    assert rows[1]["concept_name"] == 'Tylenol 5" tab' and rows[1]["concept_code"] == "00123"
    assert rows[2]["valid_end_date"] == dt.date(2099, 12, 31)
    assert [tuple(r)[:3] for r in got["concept_relationship"].collect()] == [(1, 2, "Brand name of")]
    # A second landing keeps the table already there.
    concept.write_text(concept.read_text().replace("acetaminophen", "changed"))
    again = load_vocabulary(spark, {"concept": str(concept)}, target)
    assert sorted(r["concept_name"] for r in again["concept"].collect()) == ['Tylenol 5" tab', "acetaminophen"]


def test_landing_reads_latin1_semicolon_files(spark, tmp_path):
    from wardflow.sources.landing import land_csv
    src = tmp_path / "items.csv"
    # Made-up Dutch item names, encoded as Latin-1, with a quoted field holding the separator.
    src.write_bytes("itemid;item;value\n1;Hartfréquentie;80,5\n2;\"Temp; rectaal\";\n3;Ademhaling ;\"\"\n"
                    .encode("latin-1"))
    landed = land_csv(spark, str(src), str(tmp_path / "landed"), "itemid long, item string, value string",
                      sep=";", encoding="ISO-8859-1")
    got = sorted(tuple(r) for r in landed.collect())
    assert got == [(1, "Hartfréquentie", "80,5"), (2, "Temp; rectaal", None), (3, "Ademhaling ", "")]
