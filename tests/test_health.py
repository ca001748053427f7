"""Build health report equals a plain aggregation of its inputs."""

from __future__ import annotations

import pytest

from hydrocast import jobs


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_build_health_report_aggregates_its_inputs(spark, data_dir, scale):
    base = f"{data_dir}/{scale}"
    report = {r.cruise_id: r for r in jobs.build_health_report(spark, base).collect()}
    setup = jobs.cruise_setup_validate(spark, base).toPandas()
    quarantine = jobs.cast_quarantine(spark, base).toPandas()
    audit = jobs.edit_audit(spark, base).toPandas()
    assert set(report) == set(setup["cruise_id"])
    bad = set(zip(quarantine["cruise_id"], quarantine["file_key"]))
    audit = audit[[(c, k) not in bad for c, k in zip(audit["cruise_id"], audit["file_key"])]]
    for _, s in setup.iterrows():
        r = report[s["cruise_id"]]
        q = quarantine[quarantine["cruise_id"] == s["cruise_id"]]
        a = audit[audit["cruise_id"] == s["cruise_id"]]
        assert r.n_casts == s["n_casts"] and r.ready == s["ready"]
        assert r.n_quarantined == len(q)
        assert r.n_malformed_scan == int((q["reason"] == "malformed_scan").sum())
        assert r.n_built_casts == len(a) and r.n_scans == int(a["n_scans"].sum())
        spikes = int(a[["spikes_temp", "spikes_cond", "spikes_ph", "spikes_chl"]].to_numpy().sum())
        assert r.n_spikes == spikes and r.n_all_soak == int(a["all_soak"].sum())
        if len(a):
            assert r.pct_loop_dropped == pytest.approx(100.0 * a["n_loop_dropped"].sum() / a["n_scans"].sum())
