import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallymap.llm.piece_model import PieceModel
from tallymap.llm.queries import TOKENIZER_FILE
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import sample_data_dir

CORPUS_TABLES = ("documents", "labels", "embeddings", "pages")


@pytest.fixture(scope="session")
def bpe_model() -> PieceModel:
    return PieceModel.read(TOKENIZER_FILE)


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory) -> str:
    """Copy the smallest sample dataset, adding documents with edge-case texts and null sources."""
    output_dir = tmp_path_factory.mktemp("corpus")
    for name in CORPUS_TABLES:
        table = pq.read_table(f"{sample_data_dir('sf0.001')}/{name}.parquet")
        if name == "documents":
            edge_case_rows = [
                {"doc_id": 10_000 + i, "text": text}
                for i, text in enumerate(EDGE_CASE_TEXTS)
            ]
            table = pa.concat_tables(
                [table, pa.Table.from_pylist(edge_case_rows, table.schema)]
            )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("empty-corpus")
    for name in CORPUS_TABLES:
        schema = pq.read_schema(f"{sample_data_dir('sf0.001')}/{name}.parquet")
        pq.write_table(schema.empty_table(), output_dir / f"{name}.parquet")
    return str(output_dir)
