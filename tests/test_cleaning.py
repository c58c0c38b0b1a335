"""Test that the cleaning job shuffles only candidate events and that this prefilter does not change reject reasons."""

import pytest

from footfall.jobs.cleaning import with_reject_reason
from footfall.operators import skew
from footfall.runtime import materialize
from tests.support import (
    T0,
    event,
    create_events_df,
    make_incompressible_text,
    collect_sorted_rows,
    get_shuffle_write_bytes,
)


def test_non_candidate_events_are_classified_without_being_shuffled(spark):
    page_views = [
        event(n * 5000, url=make_incompressible_text(n, 2000)) for n in range(1000)
    ]
    events_df = materialize(
        create_events_df(
            spark, [*page_views, event(300, url=make_incompressible_text(0, 2000))]
        ),
        "events",
    )
    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    rows = with_reject_reason(events_df).collect()
    assert [
        (row.access_time, row.reject_reason) for row in rows if row.reject_reason
    ] == [(T0 + 300, "fired_twice")]
    assert len(rows) == 1001
    assert get_shuffle_write_bytes(spark) - shuffle_bytes_before < 1000 * 2000 / 4


@pytest.mark.parametrize("words", [1, 1 << 20], ids=["crowded sieve", "roomy sieve"])
def test_detects_duplicates_at_any_time_offset(spark, monkeypatch, words):
    monkeypatch.setattr(skew, "_SIEVE_WORDS", words)
    cases = [
        (start, gap)
        for start in (*range(-5000, 1, 500), -1001, -999, -1)
        for gap in (1, 1000, 1001)
    ]
    events = [
        event(start + offset_ms, uid=f"{start}+{gap}", en="e_ad", sid=None)
        for start, gap in cases
        for offset_ms in (0, gap)
    ]
    rows = collect_sorted_rows(
        with_reject_reason(create_events_df(spark, events)),
        "uid",
        "access_time",
        "reject_reason",
    )
    expected_duplicates = [
        (f"{start}+{gap}", T0 + start + gap, "fired_twice")
        for start, gap in cases
        if gap <= 1000
    ]
    assert len(rows) == len(events)
    assert [row for row in rows if row[2]] == sorted(expected_duplicates)
