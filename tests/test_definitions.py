"""Compare jobs with their SQL definitions, where available, on sample and edge-case tables."""

import pytest

from lakerecon.cli import JOBS
from lakerecon.definitions import has_definition
from lakerecon.sources.inputs import SCHEMAS
from tests.support.landing import LandingZone
from tests.support.odd_tables import EdgeCaseTables
from tests.support.parallel import submit_for_selected_tests

JOBS_WITH_SQL_DEFINITION = [name for name in JOBS if has_definition(name)]


def start_jobs(request, spark, input_dir):
    return submit_for_selected_tests(
        request, lambda name: JOBS[name](spark, str(input_dir)).toArrow()
    )


@pytest.fixture(scope="module")
def sample_results(request, spark, data_dir):
    return start_jobs(request, spark, data_dir / "sf0.01")


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    landing = LandingZone(tmp_path_factory.mktemp("odd"))
    for name, rows in EdgeCaseTables(seed=1).tables().items():
        landing.add(name, *rows[::2])
        landing.add(name, *rows[1::2])
    return landing.path


@pytest.fixture(scope="module")
def odd_results(request, spark_at_scale, odd_dir):
    return start_jobs(request, spark_at_scale, odd_dir)


@pytest.fixture(scope="module")
def empty_results(request, spark, tmp_path_factory):
    landing = LandingZone(tmp_path_factory.mktemp("empty"))
    for name in SCHEMAS:
        landing.add(name)
    return start_jobs(request, spark, landing.path)


@pytest.mark.parametrize("name", JOBS)
def test_handles_empty_input_tables(name, empty_results):
    assert len(empty_results[name].result()) == (
        1 if name == "tag_coverage_rollup" else 0
    )
