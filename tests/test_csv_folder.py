"""A folder of small made-up CSV files to bronze."""

import pytest

from caretrail.plans.layers import BRONZE_TABLE, MALFORMED_TABLE, ingest_csv_folder, read_layer
from caretrail.schema import REQUIRED_COLUMNS
from caretrail.sources.feed import csv_records, landed_fields, malformed_records
from caretrail.sources.storage import Warehouse

FILE = 'patient_id,admission_date,department,hospital_id,diagnosis_desc\nP1,2024-01-02,ICU,H1,"a ""b"",\nc"\nP2,,ICU,H1,\n'
OTHER = '"hospital_id","department","admission_date","patient_id"\nH2, ER ,2024-01-03,P3\n'


def stored(spark, warehouse):
    rows = read_layer(spark, warehouse, BRONZE_TABLE).orderBy("patient_id").collect()
    return [(r.patient_id, str(r.admission_date), r.department, r.hospital_id, r.diagnosis_desc, r.line_no) for r in rows]


def test_new_files_are_added_once(spark, tmp_path):
    folder, warehouse = tmp_path / "landing", Warehouse(str(tmp_path / "warehouse"), "csv_test_")
    (folder / "sub").mkdir(parents=True)
    (folder / "a.csv").write_text(FILE)
    first = [("P1", "2024-01-02", "ICU", "H1", 'a "b",\nc', 2), ("P2", "None", "ICU", "H1", None, 3)]
    assert [ingest_csv_folder(spark, str(folder), warehouse) for _ in range(2)] == [2, 0]
    assert stored(spark, warehouse) == first
    (folder / "sub" / "b.csv").write_text(OTHER)
    assert ingest_csv_folder(spark, str(folder), warehouse) == 1
    assert stored(spark, warehouse) == [*first, ("P3", "2024-01-03", " ER ", "H2", None, 2)]


@pytest.mark.parametrize("text,message", [(FILE.replace("hospital_id", "site"), "hospital_id"), (FILE[:64], "no records")])
def test_bad_folder_is_refused_before_writing(spark, tmp_path, text, message):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "a.csv").write_text(text)
    with pytest.raises(ValueError, match=message):
        ingest_csv_folder(spark, str(tmp_path / "landing"), Warehouse(str(tmp_path / "warehouse"), "csv_test_"))
    assert not (tmp_path / "warehouse").exists()


def test_fields_in_any_column_arrive(spark, tmp_path):
    names = [f"extra_{i}" for i in range(100)]
    for name, at in zip([*REQUIRED_COLUMNS, "diagnosis_desc"], (99, 0, 70, 64, 63)):
        names[at] = name
    values = {"patient_id": "P9", "admission_date": "2024-02-03", "department": "ICU", "hospital_id": "H9", "diagnosis_desc": "note"}
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "wide.csv").write_text(",".join(names) + "\n" + ",".join(values.get(n, "x") for n in names))
    warehouse = Warehouse(str(tmp_path / "warehouse"), "csv_wide_")
    assert ingest_csv_folder(spark, str(tmp_path / "landing"), warehouse) == 1
    assert stored(spark, warehouse) == [("P9", "2024-02-03", "ICU", "H9", "note", 2)]


def test_records_of_another_width_are_set_aside_whole(spark, tmp_path):
    # made-up records: too short, too long with a quoted comma and line break, one field only, blank, well-formed
    lines = ['P1,2024-01-02,ICU', 'P2,2024-01-02,ICU,H1,"a,""b""\n",,', '"P,3"', "", "P4,2024-01-02,ICU,H1,", ",2024-01-02,ICU,H1,"]
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "a.csv").write_text("\n".join([FILE.split("\n")[0], *lines]))
    warehouse = Warehouse(str(tmp_path / "warehouse"), "csv_bad_")
    assert [ingest_csv_folder(spark, str(tmp_path / "landing"), warehouse) for _ in range(2)] == [2, 0]
    assert stored(spark, warehouse) == [(None, "2024-01-02", "ICU", "H1", None, 6), ("P4", "2024-01-02", "ICU", "H1", None, 5)]
    bad = spark.table(warehouse.catalog_name(MALFORMED_TABLE)).orderBy("line_no").collect()
    assert [(r.line_no, r.field_count, r.fields) for r in bad] == [
        (2, 3, ["P1", "2024-01-02", "ICU"]),
        (3, 7, ["P2", "2024-01-02", "ICU", "H1", 'a,"b"\n', None, None]),
        (4, 1, ["P,3"]),
    ]


@pytest.mark.parametrize("part", [landed_fields, malformed_records])
def test_records_stay_where_they_are_read(spark, tmp_path, part):
    (tmp_path / "a.csv").write_text(FILE)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = part(csv_records(spark, str(tmp_path)))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning") == 1  # of the headers


def test_a_half_stored_file_is_completed(spark, tmp_path):
    folder, warehouse = tmp_path / "landing", Warehouse(str(tmp_path / "warehouse"), "csv_half_")
    folder.mkdir()
    (folder / "a.csv").write_text(FILE)
    ingest_csv_folder(spark, str(folder), warehouse)
    (folder / "a.csv").write_text(FILE + "P7,2024-01-04,ICU,H1,\n")
    assert ingest_csv_folder(spark, str(folder), warehouse) == 1
    assert [r[0] for r in stored(spark, warehouse)] == ["P1", "P2", "P7"]
