"""Model-based jobs: fits recover known curves; forecasts cover the horizon."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from petrofold.plans import models
from tests.fixtures import REPORT_COLUMNS, write_tables


def _decline_rows():
    """Invented wells: exact hyperbolic declines, one with a missing year."""
    rows = []
    wells = {"31000000090000": (1000.0, 0.4, 0.8), "31000000090001": (300.0, 0.1, 0.3)}
    line = 2
    for well, (qi, di, b) in wells.items():
        for t in range(8):
            if well.endswith("1") and t == 3:
                continue
            q = qi / (1 + b * di * t) ** (1 / b)
            values = dict.fromkeys(REPORT_COLUMNS)
            values.update(api_well_number=well, county="North", company_name="Acme", well_type_code="OD",
                          well_status_code="AC", months_in_production="12", oil_produced_bbl=f"{q:.6f}",
                          gas_produced_mcf="0", water_produced_bbl="0", reporting_year=str(2005 + t))
            rows.append({"source_file": "decline.csv", "line_no": line, "received_at": dt.datetime(2014, 1, 1), **values})
            line += 1
    return pd.DataFrame(rows)


@pytest.fixture(scope="module")
def decline_dir(sf001):
    return write_tables(sf001, _decline_rows())


def test_hyperbolic_fit_recovers_parameters(spark, decline_dir):
    fits = {r.api_well_number: r for r in models.fit_hyperbolic_decline(spark, decline_dir).collect()}
    r = fits["31000000090000"]
    assert r.points == 8 and r.rmse_log < 0.02
    assert abs(r.qi - 1000.0) / 1000.0 < 0.05


def test_decline_forecast_continues_the_curve(spark, decline_dir):
    out = models.decline_curve_forecast(spark, decline_dir, horizon=3).orderBy("api_well_number", "forecast_year").toPandas()
    w = out[out.api_well_number == "31000000090000"]
    assert w.forecast_year.tolist() == [2013, 2014, 2015]
    truth = np.array([1000.0 / (1 + 0.8 * 0.4 * t) ** (1 / 0.8) for t in (8, 9, 10)])
    assert np.allclose(w.forecast_oil.to_numpy(), truth, rtol=0.1)
    assert (np.diff(w.forecast_oil.to_numpy()) < 0).all()


def test_trend_model_and_learner_run(spark, sf01):
    trend = models.forecast_trend_model_yearly(spark, sf01, horizon=4).toPandas()
    assert trend.is_forecast.sum() == 4
    assert (trend.yhat_lower <= trend.yhat).all() and (trend.yhat <= trend.yhat_upper).all()
    learned = models.learned_next_year_oil(spark, sf01).toPandas()
    assert len(learned) > 0 and learned.predicted_oil.notna().all() and (learned.predicted_oil >= 0).all()
