"""Weekly totals kept up to date: refreshes equal a full run and read only what is new (made-up rows)."""

from furrow.plans import revisions
from hub import offer, rows, write_hub

COLUMNS = "item", "season_week", "archive_date", "new_lines", "availability", "order_qty"


def line(i, item, week, quantity, order, day):
    return offer(i, "Ash", item, week, None, quantity, None, order, 1.0, f"2021-06-{day:02d}")


FIRST = [line(1, "Leek", "14.01", 3.0, 1.0, 1), line(2, "Leek", "14.01", 4.0, 2.0, 1), line(3, None, "14.01", 1.0, 0.0, 2), line(4, "Leek", "14.01", None, 9.0, 2)]
LATER = [line(5, "Leek", "14.01", 2.0, None, 2), line(6, "Leek", "14.01", 1.0, 5.0, 9), line(7, "Plum", None, 1.0, 1.0, 9)]


def totals(found):
    return [(*r[:2], r[2].day, *r[3:]) for r in rows(found, *COLUMNS)]


def test_refreshes_equal_a_full_run(spark, scratch):
    root = write_hub(spark, f"{scratch}/hub", dict(farm_produce=FIRST))
    for _ in range(2):
        assert totals(revisions.availability_revisions(spark, root, f"{scratch}/kept")) == [(None, "14.01", 2, 1, 1.0, 0.0), ("Leek", "14.01", 1, 2, 7.0, 3.0)]
    write_hub(spark, root, dict(farm_produce=FIRST + LATER))
    expected = [(None, "14.01", 2, 1, 1.0, 0.0), ("Leek", "14.01", 1, 2, 7.0, 3.0), ("Leek", "14.01", 2, 1, 9.0, None), ("Leek", "14.01", 9, 1, 10.0, None), ("Plum", None, 9, 1, 1.0, 1.0)]
    for folder in ("kept", "kept", "full"):
        assert totals(revisions.availability_revisions(spark, root, f"{scratch}/{folder}")) == expected


def test_a_refresh_leaves_covered_days_unread(spark, scratch):
    root = write_hub(spark, f"{scratch}/hub", dict(farm_produce=FIRST))
    before = totals(revisions.availability_revisions(spark, root, f"{scratch}/kept"))
    write_hub(spark, root, dict(farm_produce=FIRST[2:] + [LATER[2]]))  # the archive lost its first day
    assert totals(revisions.availability_revisions(spark, root, f"{scratch}/kept")) == [*before, ("Plum", None, 9, 1, 1.0, 1.0)]


def test_an_empty_archive(spark, scratch):
    root = write_hub(spark, f"{scratch}/hub", {})
    assert revisions.availability_revisions(spark, root, f"{scratch}/kept").count() == 0
