import pyarrow.parquet as pq

from tarnflow.llm.__main__ import main
from tests.llm.corpora import recorded


def test_cli_writes_results_to_output_dir(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.001")
    main(["contamination", data_dir, str(tmp_path / "result")])
    assert len(pq.read_table(tmp_path / "result")) == len(
        recorded(data_dir, "documents", "doc_id")
    )
