"""The commands of a deployment: refresh, stream, compact, report."""

from __future__ import annotations

from citywx.__main__ import main
from citywx.plans import catalog, refresh
from citywx.sources.tables import read_table
from rowcompare import rows_of


def test_deployed_views_equal_the_views_computed_at_once(spark, sf0001, tmp_path, capsys):
    root, topic = str(tmp_path / "root"), str(tmp_path / "topic")
    read_table(spark, sf0001, "report_messages").write.parquet(topic)
    main(["refresh", sf0001, root])
    main(["stream", topic, root, str(tmp_path / "checkpoint")])
    main(["compact", root])
    served = refresh.views_with_increments(spark, root)["community_year"]
    expected = catalog.current_community_year(spark, sf0001)
    assert rows_of(served.select(*expected.columns)) == rows_of(expected)
    capsys.readouterr()
    main(["report", root, "--type", "THEFT"])
    printed = capsys.readouterr().out
    assert "Thefts Weather" in printed and "Chicago Average" in printed
