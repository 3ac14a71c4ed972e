"""Tests that reports delete their intermediate tables from the shared checkpoint directory."""

from pathlib import Path

import pytest

from trawline.cluster.scratch import get_checkpoint_dir
from trawline.llm import queries


@pytest.mark.parametrize(
    "report",
    [queries.nearest_embeddings, queries.source_mix, queries.formatted_conversations],
)
def test_report_cleans_up_intermediate_tables(spark, corpus, report):
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    existing_files = set(checkpoint_dir.rglob("*.parquet"))
    result_df = report(spark, corpus)
    new_files = {
        path.name for path in set(checkpoint_dir.rglob("*.parquet")) - existing_files
    }
    assert new_files == {Path(file).name for file in result_df.inputFiles()}
    assert (
        len({Path(file).parent for file in result_df.inputFiles()}) == 1
        and result_df.count() > 0
    )
