import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hirelake.llm.documents import CORPUS_TABLES
from tests.llm.corpus import make_documents, edge_case_rows, with_clashing_columns


@pytest.fixture(scope="session")
def odd_documents(spark):
    return with_clashing_columns(make_documents(spark, edge_case_rows())).coalesce(2)


@pytest.fixture(scope="session")
def empty_corpus_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty-corpus")
    for name, ddl in CORPUS_TABLES.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        pq.write_table(pa.Table.from_pylist([], schema), folder / f"{name}.parquet")
    return str(folder)
