"""Check that every named query matches its SQL definition and has a scalable physical plan."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from spinlog.queries import all_queries, sql_definition, upkeep
from tests.support import LARGE_DATA_SETTINGS, assert_matches_sql, rows, run_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if sql_definition(query)]

# Cartesian and nested loop joins, and operators that serialize rows to Python workers.
UNSCALABLE_OPERATORS = re.compile(
    "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow"
)


class ConcurrentQueryRunner:
    """Runs the selected tests' queries concurrently, since one query leaves most cores idle."""

    folder: str
    settings = {}

    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, request):
        return request.getfixturevalue(cls.folder)

    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, data_dir):
        session = spark.newSession()
        for key, value in cls.settings.items():
            session.conf.set(key, value)

        def run_query(name):
            result_df = QUERIES[name](session, data_dir)
            return (
                result_df.toArrow(),
                result_df._jdf.queryExecution().executedPlan().toString(),
            )

        names = [
            t.callspec.params["name"]
            for t in request.session.items
            if t.cls is request.cls
        ]
        with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
            patch.setattr("spinlog.operators.joins.SAMPLE_ONE_IN", 1)
            yield {name: pool.submit(run_query, name) for name in names}
            pool.shutdown(cancel_futures=True)

    @staticmethod
    def check(results, data_dir, name):
        actual, plan = results[name].result()
        assert not UNSCALABLE_OPERATORS.search(plan)
        expected = run_sql(data_dir, sql_definition(QUERIES[name]))
        assert actual.column_names == expected.column_names
        assert rows(actual) == rows(expected)
        return actual


class TestSampleTables(ConcurrentQueryRunner):
    folder = "medium_dir"

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_matches_sql(self, results, data_dir, name):
        assert self.check(results, data_dir, name).num_rows > 0


class TestEdgeCasesWithLargeDataSettings(ConcurrentQueryRunner):
    folder = "odd_dir"
    settings = LARGE_DATA_SETTINGS

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_matches_sql(self, results, data_dir, name):
        assert self.check(results, data_dir, name).num_rows > 0


class TestEmptyTables(ConcurrentQueryRunner):
    folder = "empty_dir"

    @pytest.mark.parametrize("name", QUERIES)
    def test_matches_sql_or_returns_no_rows(self, results, data_dir, name):
        if name in QUERIES_WITH_SQL:
            self.check(results, data_dir, name)
        elif name == "compact_warehouse":
            stats = results[name].result()[0]
            assert (
                rows(stats, "rows_after", "folders_after", "control_total")
                == [(0, 1, 0)] * 3
            )
        else:
            assert results[name].result()[0].num_rows == 0


def test_compaction_stats_match_sql_except_folders_before(spark, odd_dir):
    stats_df = upkeep.compact_warehouse(spark, odd_dir, loads=2)
    assert_matches_sql(
        stats_df.drop("folders_before"), odd_dir, upkeep.COMPACTED_TOTALS_SQL
    )
    assert ("scrobbles", 3) in rows(stats_df, "table_name", "folders_before")
