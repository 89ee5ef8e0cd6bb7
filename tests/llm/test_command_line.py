from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from cargomirror.llm.__main__ import REPORTS, main
from tests.helpers import get_file_mtimes, values
from tests.llm.corpora import make_documents


def test_writes_report_and_refuses_to_overwrite(spark, tmp_path):
    make_documents(spark, [(1, "one"), (2, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    output_dir = tmp_path / "manifest"
    main(["shard_manifest", str(tmp_path), str(output_dir)])
    assert values(spark.read.parquet(str(output_dir)), "size") == [1, 4]

    original_mtimes = get_file_mtimes(output_dir)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(["shard_manifest", str(tmp_path), str(output_dir)])
    assert get_file_mtimes(output_dir) == original_mtimes


def test_help_lists_every_report(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(report.__name__ in help_text for report in REPORTS)
