import pytest
from pyspark.errors import AnalysisException

from starloom.llm.__main__ import main
from tests.llm.corpus import make_documents_df
from tests.support import values


def test_job_writes_output_and_fails_if_it_already_exists(spark, tmp_path):
    docs = make_documents_df(spark, [(1, "Same"), (2, "same"), (3, "other")])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    arguments = ["exact-duplicate-documents", str(tmp_path), str(tmp_path / "result")]
    main(arguments)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(arguments)
    result = spark.read.parquet(arguments[-1])
    assert values(result, "doc_id", "keep_id") == [(1, 2), (2, 2), (3, 3)]


def test_help_includes_job_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "85% of their" in " ".join(capsys.readouterr().out.split())
