"""The merged log holds every event of the log, the extract files and the feed once."""

from shoplens.plans import jobs
from shoplens.plans.inputs import clean, feed, lines
from shoplens.schema import CLEAN_COLUMNS, RAW_COLUMNS
from shoplens.sources.extract import parse_lines
from shoplens.sources.feed import parse_feed, valid_events
from tests.compare import normalized
from tests.conftest import data_dir


def test_flags_tell_the_sources_of_each_event(spark, tmp_path):
    folder = data_dir("odd")
    for _ in range(2):
        merged = jobs.consolidate_clean_log(spark, folder, str(tmp_path / "log"))
    rows = merged.collect()
    assert len(rows) == len({tuple(r[c] for c in RAW_COLUMNS) for r in rows})
    assert all(r["in_log"] or r["in_lines"] or r["in_feed"] for r in rows)
    assert normalized(merged.where("in_log").select(*CLEAN_COLUMNS).collect()) == normalized(clean(spark, folder).select(*CLEAN_COLUMNS).collect())
    events = valid_events(parse_feed(feed(spark, folder))).distinct()
    assert normalized(merged.where("in_feed").select(*CLEAN_COLUMNS).collect()) == normalized(events.select(*CLEAN_COLUMNS).collect())
    typed = parse_lines(lines(spark, folder)).where("reason is null and tsp between 1511539200 and 1512316800")
    assert normalized(merged.where("in_lines").select(*RAW_COLUMNS).collect()) == normalized(typed.select(*RAW_COLUMNS).distinct().collect())
