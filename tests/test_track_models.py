"""Flight-time deviation models and what-if scenario scoring."""

import json
from dataclasses import replace

import pytest
from skylag.queries import tracks
from skylag.sources.exports import get_latest_export_path
from tests.builders import scenario, track
from tests.support import assert_same_rows, run_reference_sql, collect_sorted_rows


@pytest.fixture
def planted(spark):
    """A synthetic dataset in which each degree of destination temperature adds one minute of flight time."""
    return spark.range(200).selectExpr(
        "id AS ingest_seq",
        "double(id % 20) AS wx_dest_t0_temperature_2m",
        "double(NULL) AS wx_dest_t0_visibility",
        "60D * (id % 20) AS flight_time_diff_sec",
    )


@pytest.mark.query("destination_delay_report", "odd_data")
def test_destination_report_aggregates_scored_scenarios(spark, odd_data, result):
    scored = tracks.scenario_scoring(spark, odd_data).toArrow()
    id_columns = ["ingest_seq", "flight_id", "origin_icao", "dest_icao"]
    assert_same_rows(
        scored.select(id_columns),
        run_reference_sql(odd_data, "scenario_load").select(id_columns),
    )
    current_weather_by_icao = {
        row["icao"]: row["description"]
        for row in run_reference_sql(odd_data, "outlook_values").to_pylist()
        if not row["offset_min"]
    }
    expected = [
        (
            destination,
            len(inbound),
            inbound["origin_icao"].nunique(),
            pytest.approx(inbound["predicted_delay_sec"].mean() / 60, rel=1e-3),
            *[
                (inbound["bucket"] == bucket).sum()
                for bucket in ("no delay expected", "5-15 minutes", "over 15 minutes")
            ],
            current_weather_by_icao.get(destination),
        )
        for destination, inbound in scored.to_pandas().groupby("dest_icao")
    ]
    assert collect_sorted_rows(result) == expected
