"""Regression tests that pin the clinical definitions so that any change is detected."""

from __future__ import annotations

import pytest

from tests.comparing import assert_rows
from tests.odd_tables import write_table
from tests.rows import patient
from wardflow.jobs.flags import keyword_match
from wardflow.operators.distress import FEATURE_COLUMNS, KEYWORD_RULES

# Expected keywords for each flag. Keep the agreed spellings as they are.
KEYWORDS = {
    "diagnosis": """post surgery; Ashtma; bronchiectasis; pneumonia; lung abscess;
        interstitial lung disease; pulmonary edema; Diabetic ketosis; tachypneoa; orthopnea""",
    "symptoms": """Breathlessness; shortness of breath; tiredness; chest pain;
        sudden onset sweating; abdominal pain; decreased urination; increased urination""",
    "history": """uncontrolled diabetes; heart disease; abdomen pain; sweating; trauma to chest;
        post surgery; major surgery; chest pain; breathlessness""",
    "orders": """nebulizer; NIV; o2 face mask; nasal cannula; salbutamol; formetarol;
        inhalational hydrocortisone; aspirin; sodium bicarb infusion; soda bicarb; bicarb infusion;
        lasix; furosemide; intercostal drainage tube; insulin infusion""",
}

# Expected feature table columns, in order.
HEADER = """
    _id name lastName initialSymtoms allergies chiefComplaint otherComplications onSet
    signsAtAdmission symptomsAtAdmission chronic immune vitals
    age.year age.month age.day age.hour age.minute
    orders.active.medications orders.active.labs orders.active.diets orders.active.bloods
    orders.active.procedures orders.active.vents
    orders.pending.medications orders.pending.labs orders.pending.diets
    orders.pending.communications orders.pending.bloods orders.pending.procedures
    orders.pending.vents
    orders.completed.medications orders.completed.labs orders.completed.diets
    orders.completed.communications orders.completed.bloods orders.completed.procedures
    orders.completed.vents
    notes.finalNotes isRelevantDiagnose isRelevantSymptoms isRelevantHistory isRelevantOrder
    isAbgAbnormal isRbsAbnormal isDiabeticKetosis
""".split()


@pytest.mark.parametrize("flag", KEYWORDS)
def test_flag_keywords_match_definition(flag):
    assert list(KEYWORD_RULES[flag].keywords) == [
        k.strip() for k in KEYWORDS[flag].split(";")
    ]


def test_feature_columns_match_expected_header():
    assert list(FEATURE_COLUMNS) == HEADER and len(HEADER) == 46


def test_keyword_match_searches_nested_text_fields(spark, tmp_path):
    plan = {"components": [{"displayName": "Plan", "value": "treat PNEUMONIA"}]}
    finding = {"label": "X-ray", "attributes": {"impression": {"value": "pneumonia?"}}}
    patient_rows = [
        patient("note", notes={"finalNotes": [None, {"content": [None, plan]}]}),
        patient("report", documents=[finding]),
        patient("neither", diagnoses=["pneu", "monia"]),
    ]
    write_table(tmp_path, "patients", patient_rows)
    expected = [("note", True), ("report", True), ("neither", False)]
    assert_rows(keyword_match(spark, str(tmp_path)), expected)
