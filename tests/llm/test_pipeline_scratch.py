from pathlib import Path
from urllib.parse import urlparse

import corpus_pipeline
from termlake.workspace import get_shared_folder
from tests.llm.corpora import make_parquet_df
from tests.llm.test_language import SYLLABLES, generate_text


def test_pipeline_leaves_only_final_output_in_scratch_directory(spark, tmp_path):
    docs = [
        (n, generate_text(lang, 60, n % 30), lang, "web", None)
        for n, lang in enumerate([*SYLLABLES] * 12)
    ]
    ddl = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    make_parquet_df(spark, docs, ddl).write.parquet(str(tmp_path / "documents.parquet"))
    scratch_dir = Path(urlparse(get_shared_folder(spark)).path, "scratch")
    existing_paths = set(scratch_dir.glob("*"))
    chunks_df = corpus_pipeline.run(spark, str(tmp_path))
    assert {row.doc_id for row in chunks_df.collect()} == set(range(30))
    assert set(scratch_dir.glob("*")) - existing_paths == {
        Path(urlparse(file).path).parent for file in chunks_df.inputFiles()
    }
