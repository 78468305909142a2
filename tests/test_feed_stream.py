"""The monthly feed as a stream."""

from estatelens.plans import feed
from estatelens.sources.tables import FEED_SCHEMA, read_feed_lines, read_sales
from estatelens.streaming import feed_stream


def test_a_month_in_several_files_loses_no_line(spark, sf0001, tmp_path):
    lines = read_feed_lines(spark, sf0001)
    for part in range(2):  # every month is split over both landed files, with a restart between them
        lines.where(f"line_id % 2 = {part}").coalesce(1).write.parquet(f"{tmp_path}/landing/part={part}")
        feed_stream.start_feed_upsert(spark, f"{tmp_path}/landing/*/*.parquet", f"{tmp_path}/state",
                                      f"{tmp_path}/checkpoint").awaitTermination()
    rows = lambda df: sorted(map(repr, df.collect()))
    streamed = feed_stream.current_sales(spark, read_sales(spark, sf0001), f"{tmp_path}/state")
    assert rows(streamed) == rows(feed.apply_monthly_changes(spark, sf0001))
    assert feed_stream.quarantined_lines(spark, f"{tmp_path}/state").count() == feed.monthly_feed_quarantine(spark, sf0001).count()


def test_a_month_applied_in_parts_loses_no_line(spark, sf0001, tmp_path):
    parsed, base = feed.parsed_lines(spark, sf0001), read_sales(spark, sf0001)
    rows = lambda df: sorted(map(repr, df.collect()))
    feed.apply_feed(spark, base, parsed.where("line_id % 2 = 0"), f"{tmp_path}/state")
    merged = feed.apply_feed(spark, base, parsed, f"{tmp_path}/state")  # the first half is sent again
    assert rows(merged) == rows(feed.apply_monthly_changes(spark, sf0001))
    stored = feed_stream.quarantined_lines(spark, f"{tmp_path}/state")
    assert rows(stored) == rows(feed.monthly_feed_quarantine(spark, sf0001))


def test_repeats_count_within_a_file_but_not_in_later_ones(spark, tmp_path):
    # made-up feed lines: one sale twice in January and again in February
    line = "{{0000000{0}-0000-0000-0000-000000000000}},{1},2024-01-02 00:00,E3 4AB,F,N,L,1,,HIGH ST,,LONDON,,,A,A"
    sent = [("2024-01", line.format(1, 100)), ("2024-01", line.format(1, 100) + "  "),
            ("2024-02", line.format(1, 100)), ("2024-02", line.format(2, 7))]
    for number, (month, text) in enumerate(sent):
        spark.createDataFrame([(number, f"changes-{month}.txt", number, text)], FEED_SCHEMA).write.parquet(
            f"{tmp_path}/landing/part={number}")
    feed_stream.start_new_sales_counts(spark, f"{tmp_path}/landing/*/*.parquet", f"{tmp_path}/counts",
                                       f"{tmp_path}/checkpoint").awaitTermination()
    found = feed_stream.new_sales_counts(spark, f"{tmp_path}/counts")
    assert sorted(map(tuple, found.collect())) == [("2024-01", "E3", 2, 200), ("2024-02", "E3", 1, 7)]
