"""Steps of the team ratings."""

from __future__ import annotations

from hoopcast.operators import ratings


def test_no_step_gathers_the_schools(spark, monkeypatch):
    # Made-up margins of three schools that met each other.
    games = [("a", "b", 5.0), ("b", "c", 3.0), ("a", "c", 9.0)]
    sides = [(2016, x, y, m) for x, y, m in games] + [(2016, y, x, -m) for x, y, m in games]
    plans, stored = [], ratings.written

    def noted(df, job):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return stored(df, job)

    monkeypatch.setattr(ratings, "written", noted)
    rated = ratings.solve_ratings(spark.createDataFrame(sides, "season int, schoolid string, opponent string, margin double"))
    assert {r.schoolid: round(r.rating, 6) for r in rated.collect()} == {"a": 3.5, "b": -0.5, "c": -3.0}
    assert len(plans) > 2 and not any("Broadcast" in plan for plan in plans)
