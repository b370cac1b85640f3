import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.llm.support import SCHEMA

TABLES = {
    "documents": f"{SCHEMA}, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}


def _write(path, rows, schema):
    """Write rows as three Parquet files, filling missing trailing columns with nulls."""
    schema = to_arrow_schema(StructType.fromDDL(schema))
    path.mkdir()
    for part in range(3):
        records = [dict(zip(schema.names, row)) for row in rows[part::3]]
        pq.write_table(pa.Table.from_pylist(records, schema), path / f"{part}.parquet")


@pytest.fixture(scope="session")
def frame_of(spark, tmp_path_factory):
    def build_dataframe(rows, schema=SCHEMA):
        path = tmp_path_factory.mktemp("rows") / "table"
        _write(path, list(rows), schema)
        return spark.read.parquet(str(path))

    return build_dataframe


@pytest.fixture(scope="session")
def corpus_of(spark, tmp_path_factory):
    """Return a factory that writes a corpus data folder. Omitted tables are empty."""

    def build_corpus(**tables):
        folder = tmp_path_factory.mktemp("corpus")
        for table_name, schema in TABLES.items():
            _write(
                folder / f"{table_name}.parquet",
                list(tables.get(table_name, [])),
                schema,
            )
        return str(folder)

    return build_corpus


@pytest.fixture(scope="session")
def empty_corpus(corpus_of):
    return corpus_of()
