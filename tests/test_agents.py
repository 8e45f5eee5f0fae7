from shopflow.operators import agents as A
from shopflow.plans import agents as agent_jobs
from tests import brute
from tests.helpers import rows


def test_classification_matches_plain_python(spark, root):
    rules = brute.read(root, "agent_rules")
    exp = {}
    for m in brute.messages(root):
        exp[(m["partition"], m["offset"])] = dict(user_agent=m["event"]["user_agent"],
                                                  **brute.classify(m["event"]["user_agent"], rules))
    got = {(r.pop("partition"), r.pop("offset")): r for r in rows(agent_jobs.ua_enrich(spark, root))}
    assert got == exp


def test_agent_rows_and_dimension(spark, root):
    msgs = brute.messages(root)
    agents = [m["event"]["user_agent"] for m in msgs if m["event"]["user_agent"]]
    got = rows(agent_jobs.ua_rows(spark, root))
    assert len(got) == len(agents)
    assert all(r["user_agent_id"] == brute.md5(r["user_agent_raw"]) for r in got)
    dim = {r["user_agent_raw"]: r["events"] for r in rows(agent_jobs.user_agent_dim(spark, root))}
    counts = {}
    for a in agents:
        counts[a] = counts.get(a, 0) + 1
    assert dim == counts


def test_empty_agent_gives_false_flags(spark):
    rules = [A.Rule("browser", 1, "Chrome/([0-9.]+)", "Chrome", None, None, None),
             A.Rule("device", 1, "(iPhone)", "iPhone", "Apple", "mobile", True)]
    df = spark.createDataFrame([(None,), ("",), ("  ",), ("Chrome/1.2 iPhone",)], "user_agent string")
    out = {r.user_agent: r for r in A.classify(df, rules).collect()}
    for ua in (None, ""):
        r = out[ua]
        assert r.browser_family is None and r.os_family is None and r.device_model is None
        assert (r.is_mobile, r.is_tablet, r.is_touch_capable, r.is_pc, r.is_bot) == (False,) * 5
    assert out["  "].browser_family == "Other" and out["  "].browser_version is None
    assert out["Chrome/1.2 iPhone"].browser_version == "1.2" and out["Chrome/1.2 iPhone"].is_mobile


def test_plan_has_no_python_or_join(spark, root):
    plan = agent_jobs.ua_enrich(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "Join" not in plan
