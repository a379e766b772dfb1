import datetime as dt

from linkdex.operators import quality as q
from tests.conftest import edge_log, line_table


def _brute_adjacency_issues(lines):
    """Straightforward per-line reading of the issue rules, used as the expected result."""
    rows = [("f.txt", i + 1, s) for i, s in enumerate(lines)]
    out = set()
    first_text = {}
    first_with_friends = {}
    for src, no, line in rows:
        fields = line.split("\t")
        f1 = fields[1] if len(fields) > 1 else ""
        entries = [e for e in f1.split(",") if e != ""]
        uid = int(fields[0]) if fields[0].lstrip("+-").isdigit() else None
        blank = line == ""
        flags = {
            "blank": blank,
            "no_friends": not blank and (len(fields) < 2 or not entries),
            "trailing_commas": f1.endswith(",") and bool(entries),
            "extra_field": len(fields) >= 3,
            "leading_zero": not blank and any(len(x) >= 2 and x[0] == "0" and x[1].isdigit() for x in [fields[0]] + entries),
            "self_loop": uid is not None and any(e.isdigit() and int(e) == uid for e in entries),
        }
        repeated = not blank and line in first_text
        flags["repeated_line"] = repeated
        flags["split_list"] = uid is not None and uid in first_with_friends
        if not blank:
            first_text.setdefault(line, no)
        if uid is not None and entries and not repeated:
            first_with_friends.setdefault(uid, no)
        out |= {(src, no, name) for name, on in flags.items() if on}
    return out


def test_adjacency_issues_match_brute_force(spark):
    lines = ["7", "7\t", "7\t,,", "", "0042\t5,06,7,\tsynced", "8\t1,2,,", "9\t9,3", "8\t4", "8\t1,2,,", "", "10\t11", "10\t11"]
    got = {(r.src, r.line_no, r.issue) for r in q.adjacency_line_issues(line_table(spark, lines)).collect()}
    assert got == _brute_adjacency_issues(lines)


def test_profile_issues(spark):
    lines = ["1,a,b,c,d,e,f,g,h,1/2/1990", "1,a,b,c,d,e,f,g,h,2/30/1990,extra", "2,a,b", "3,a,b,c,d,e,f,g,h,"]
    got = {(r.line_no, r.issue) for r in q.profile_line_issues(line_table(spark, lines)).collect()}
    assert got == {(1, "superseded"), (2, "extra_fields"), (2, "bad_date"), (3, "short"), (4, "bad_date")}
    dup = q.duplicate_profile_ids(line_table(spark, lines)).collect()
    assert [(r.user_id, r.n_lines, r.win_line_no, r.dob, r.n_dobs) for r in dup] == [(1, 2, 2, None, 1)]


def test_repeats_lateness_and_dedup(spark):
    log = edge_log(spark, [(1, 2), (3, None), (4, 5)])
    log = log.unionByName(log.limit(1)).unionByName(log.where("friend_id IS NULL"))
    reps = {(r.user_id, r.friend_id, r.n_copies) for r in q.repeated_rows(log).collect()}
    assert reps == {(1, 2, 2), (3, None, 2)}
    assert q.dedup_log(log).count() == 3
    later = log.selectExpr("user_id + 10 AS user_id", "friend_id", "listed_at", "ingested_at + INTERVAL 1 DAY AS ingested_at", "channel")
    assert [r.user_id > 10 for r in q.dedup_log(later.unionByName(log)).collect()] == [False] * 3 + [True] * 3
    late = spark.createDataFrame(
        [(1, 2, dt.datetime(2026, 1, 1, 23), dt.datetime(2026, 1, 3, 0, 0, 1), "app"),
         (1, 3, dt.datetime(2026, 1, 1, 1), dt.datetime(2026, 1, 1, 2), "app")],
        "user_id bigint, friend_id bigint, listed_at timestamp, ingested_at timestamp, channel string",
    )
    row = q.late_arrivals(late).first()
    assert (row.day, row.n_rows, row.n_late, row.max_delay_s) == (dt.date(2026, 1, 1), 2, 1, 25 * 3600 + 1)
