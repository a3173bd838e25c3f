"""Text files without a recorded encoding."""

from stresslens.sources.text_files import import_answer_files

HEADER = "response_id,employee_id,signature,age,household_income,año\n"


def test_text_survives_either_encoding(spark, tmp_path):
    # Made-up answers for the test.
    (tmp_path / "plain [1].csv").write_bytes((HEADER + '1, é ,"a,""b""\r\nc",30,1.5,2024\n2,,"",x,,\n').encode("utf-8"))
    (tmp_path / "old 2%.csv").write_bytes((HEADER + "3,ñandú,ÿ,,1e3,2023\n").encode("latin-1"))
    rows = sorted(tuple(r) for r in import_answer_files(spark, str(tmp_path)).collect())
    assert rows == [
        (1, " é ", 'a,"b"\r\nc', 30, 1.5, 2024, "utf-8"),
        (2, None, "", None, None, None, "utf-8"),
        (3, "ñandú", "ÿ", None, 1000.0, 2023, "latin-1"),
    ]


def test_folder_without_files_gives_no_rows(spark, tmp_path):
    assert import_answer_files(spark, str(tmp_path)).collect() == []
