"""Compare corpus jobs with their reference SQL run in DuckDB. All edge-case texts are synthetic."""

from random import Random

import duckdb
import pyarrow.parquet as pq
import pytest

from quarterbook.llm.jobs import benchmark_contamination, near_duplicate_groups
from quarterbook.llm.tables import SCHEMAS
from quarterbook.sql_files import build_duckdb_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, make_doc_rows, generate_text, write_corpus
from tests.support.compare import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory) -> str:
    """Corpus with exact and near duplicates, leaked benchmark items, duplicate rows, duplicate IDs and null IDs."""
    rng = Random(5)
    items = [generate_text(rng, num_words) for num_words in (3, 9, 10, 11, 30)]
    texts = [
        f"{generate_text(rng, 40)} {item.upper()}, {generate_text(rng, 20)}"
        for item in [*items, items[-1][:120]]
    ]
    texts += [*texts[:3], *(f"{text} appended" for text in texts), *EDGE_CASE_TEXTS]
    docs = [
        *make_doc_rows(texts),
        *make_doc_rows([texts[0], None, generate_text(rng, 90)]),
        {"text": items[2]},
        {},
    ]
    benchmark = [
        {"item_id": n, "text": text}
        for n, text in enumerate([*items, items[0], None, "", "X"], start=7)
    ]
    corpus_dir = tmp_path_factory.mktemp("odd_corpus")
    return write_corpus(
        corpus_dir,
        documents=docs,
        benchmark=[*benchmark, benchmark[1], {"text": "42 7"}],
    )


@pytest.mark.parametrize("corpus", ["sample_dir", "odd_corpus"])
@pytest.mark.parametrize("job", [near_duplicate_groups, benchmark_contamination])
def test_job_matches_reference_sql(request, spark, job, corpus):
    data_dir = request.getfixturevalue(corpus)
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        expected = conn.sql(build_duckdb_sql(job.__name__)).to_arrow_table()
    actual = job(spark, data_dir).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(collect_rows(actual), collect_rows(expected))
