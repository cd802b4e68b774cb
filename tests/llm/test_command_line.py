from __future__ import annotations

from grantlens.llm import __main__ as command_line
from grantlens.llm.secret_scan import SCANS_TABLE
from grantlens.storage.store import Store
from tests.llm.corpora import documents, generate_text


def test_jobs_share_output_directory_and_resume_from_saved_state(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    documents(
        spark, [(1, generate_text(50, 1)), (2, generate_text(50, 2))]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    for job in ("secret_findings", "document_sketches", "secret_findings"):
        command_line.main([job, "--data", str(tmp_path), "--output", f"{tmp_path}/out"])

    output = Store(spark, f"{tmp_path}/out")
    assert [
        output.read(name).count()
        for name in ("secret_findings", "document_sketches", SCANS_TABLE)
    ] == [2, 2, 2]
