"""Seawater physics as Spark column expressions.

Practical salinity (PSS-78 with the Hill et al. 1986 low-salinity extension),
potential temperature and in-situ density (UNESCO 1983 / EOS-80), depth from
pressure (UNESCO 1983) and oxygen solubility (Garcia and Gordon 1992).

Multi-step formulas are added to a DataFrame in staged projections, one named
intermediate per stage, so that expression trees stay small and every stage
fuses into the same whole-stage-codegen span.  Temporary columns start with
``_sw_`` and are dropped before returning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrocast.functions.expr import col, poly, safe_div

# PSS-78 coefficients (UNESCO 1983): a for the salinity polynomial in sqrt(Rt),
# b for its temperature correction, c for rt(t), d and e for Rp(t, p, R).
PSS_A = (0.0080, -0.1692, 25.3851, 14.0941, -7.0261, 2.7081)
PSS_B = (0.0005, -0.0056, -0.0066, -0.0375, 0.0636, -0.0144)
PSS_C = (0.6766097, 2.00564e-2, 1.104259e-4, -6.9698e-7, 1.0031e-9)
PSS_D = (3.426e-2, 4.464e-4, 4.215e-1, -3.107e-3)
PSS_E = (2.070e-5, -6.370e-10, 3.989e-15)
PSS_K = 0.0162
C3515 = 42.914  # conductivity of standard seawater at S=35, t68=15, p=0, in mS/cm
T68_FACTOR = 1.00024

_TMP = "_sw_"


def _drop_tmp(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith(_TMP)])


def _ft68(t68: Column) -> Column:
    return (t68 - 15.0) / (1.0 + PSS_K * (t68 - 15.0))


def _sp_poly(x: Column, ft: Column) -> Column:
    return poly(x, *PSS_A) + ft * poly(x, *PSS_B)


def with_practical_salinity(df: DataFrame, cond_s_m: str, temp_its90: str, pres_dbar: str,
                            out: str = "SP", offset: Column | float | None = None) -> DataFrame:
    """Add PSS-78 practical salinity from conductivity (S/m), ITS-90 temperature
    and pressure (dbar).  Below salinity 2 the Hill et al. (1986) extension is
    applied with the continuity ratio at SP = 2; results are not negative.
    NULL where an input is NULL or the conductivity is negative.  ``offset``
    (a column or number) is added afterwards.
    """
    c, t, p = F.col(cond_s_m), F.col(temp_its90), F.col(pres_dbar)
    t68 = F.col(_TMP + "t68")
    r = F.col(_TMP + "r")
    d1, d2, d3, d4 = PSS_D
    df = df.withColumns({
        _TMP + "t68": t * T68_FACTOR,
        _TMP + "r": F.when(c >= 0, c * 10.0 / C3515),
    })
    rp = 1.0 + safe_div(p * poly(p, *PSS_E), poly(t68, 1.0, d1, d2) + (d3 + d4 * t68) * r)
    df = df.withColumns({
        _TMP + "rt": safe_div(r, rp * poly(t68, *PSS_C)),
        _TMP + "ft": _ft68(t68),
    })
    rt, ft = F.col(_TMP + "rt"), F.col(_TMP + "ft")
    df = df.withColumn(_TMP + "x", F.when(rt >= 0, F.sqrt(rt)))
    x = F.col(_TMP + "x")
    df = df.withColumn(_TMP + "sp", _sp_poly(x, ft))
    df = _with_hill_ratio(df, t68, ft)
    sp = F.col(_TMP + "sp")
    hill_x = 400.0 * rt
    sqrty = 10.0 * x
    part1 = 1.0 + hill_x * (1.5 + hill_x)
    part2 = 1.0 + sqrty * (1.0 + sqrty * (1.0 + sqrty))
    hill = F.col(_TMP + "hill_ratio") * (sp - PSS_A[0] / part1 - PSS_B[0] * ft / part2)
    value = F.when(sp < 2.0, hill).otherwise(sp)
    value = F.when(value < 0.0, F.lit(0.0)).otherwise(value)
    if offset is not None:
        value = value + (offset if isinstance(offset, Column) else F.lit(offset))
    return _drop_tmp(df.withColumn(out, value))


def _with_hill_ratio(df: DataFrame, t68: Column, ft: Column) -> DataFrame:
    """Ratio that makes the Hill extension meet PSS-78 at SP = 2: one modified
    Newton-Raphson step for sqrt(Rt) at SP = 2, then 2 / Hill(SP=2)."""
    g0, g1 = 2.641463563366498e-1, 2.007883247811176e-4
    a, b = PSS_A, PSS_B

    def d_sp(x: Column) -> Column:
        da = a[1] + (2 * a[2] + (3 * a[3] + (4 * a[4] + 5 * a[5] * x) * x) * x) * x
        db = b[1] + (2 * b[2] + (3 * b[3] + (4 * b[4] + 5 * b[5] * x) * x) * x) * x
        return da + ft * db

    df = df.withColumn(_TMP + "x0", g0 + g1 * t68)
    x0 = F.col(_TMP + "x0")
    df = df.withColumns({_TMP + "sp_est": _sp_poly(x0, ft), _TMP + "dsp0": d_sp(x0)})
    sp_est, dsp0 = F.col(_TMP + "sp_est"), F.col(_TMP + "dsp0")
    df = df.withColumn(_TMP + "x1", x0 - (sp_est - 2.0) / dsp0)
    df = df.withColumn(_TMP + "xm", 0.5 * (F.col(_TMP + "x1") + x0))
    df = df.withColumn(_TMP + "x2", x0 - (sp_est - 2.0) / d_sp(F.col(_TMP + "xm")))
    x2 = F.col(_TMP + "x2")
    hx = 400.0 * x2 * x2
    sqrty = 10.0 * x2
    part1 = 1.0 + hx * (1.5 + hx)
    part2 = 1.0 + sqrty * (1.0 + sqrty * (1.0 + sqrty))
    return df.withColumn(_TMP + "hill_ratio", 2.0 / (2.0 - a[0] / part1 - b[0] * ft / part2))


def adiabatic_lapse_rate(s: Column, t: Column, p: Column) -> Column:
    """Bryden (1973) adiabatic lapse rate, deg C per dbar (UNESCO 1983)."""
    ds = s - 35.0
    g0 = poly(t, 3.5803e-5, 8.5258e-6, -6.836e-8, 6.6228e-10) + ds * poly(t, 1.8932e-6, -4.2393e-8)
    g1 = poly(t, 1.8741e-8, -6.7795e-10, 8.733e-12, -5.4481e-14) + ds * poly(t, -1.1351e-10, 2.7759e-12)
    g2 = poly(t, -4.6206e-13, 1.8676e-14, -2.1687e-16)
    return g0 + (g1 + g2 * p) * p


def with_potential_temperature(df: DataFrame, sal: str, t68: str, pres: str, out: str = "theta",
                               ref_pres: float = 0.0) -> DataFrame:
    """Add UNESCO 1983 potential temperature (IPTS-68) at ``ref_pres``: the
    lapse rate integrated by the report's four-step Runge-Kutta scheme.  Each
    step is its own projection."""
    s, p = F.col(sal), F.col(pres)
    h = F.lit(ref_pres) - p
    df = df.withColumn(_TMP + "k", h * adiabatic_lapse_rate(s, F.col(t68), p))
    k = F.col(_TMP + "k")
    df = df.withColumns({_TMP + "t": F.col(t68) + 0.5 * k, _TMP + "q": k})
    t_, q_ = F.col(_TMP + "t"), F.col(_TMP + "q")
    df = df.withColumn(_TMP + "k", h * adiabatic_lapse_rate(s, t_, p + 0.5 * h))
    df = df.withColumns({_TMP + "t": t_ + 0.29289322 * (k - q_),
                         _TMP + "q": 0.58578644 * k + 0.121320344 * q_})
    df = df.withColumn(_TMP + "k", h * adiabatic_lapse_rate(s, t_, p + 0.5 * h))
    df = df.withColumns({_TMP + "t": t_ + 1.707106781 * (k - q_),
                         _TMP + "q": 3.414213562 * k - 4.121320344 * q_})
    df = df.withColumn(_TMP + "k", h * adiabatic_lapse_rate(s, t_, p + h))
    return _drop_tmp(df.withColumn(out, t_ + (k - 2.0 * q_) / 6.0))


def with_density(df: DataFrame, sal: str, t68: str, pres: str, out: str = "rho") -> DataFrame:
    """Add EOS-80 in-situ density (kg/m3) with the secant bulk modulus at
    pressure p/10 bar.  NULL where an input is NULL or salinity is negative."""
    s, t, p = F.col(sal), F.col(t68), F.col(pres)
    df = df.withColumn(_TMP + "s", F.when(s >= 0, s))
    s = F.col(_TMP + "s")
    df = df.withColumn(_TMP + "s15", s * F.sqrt(s))
    s15 = F.col(_TMP + "s15")
    rw = poly(t, 999.842594, 6.793952e-2, -9.095290e-3, 1.001685e-4, -1.120083e-6, 6.536332e-9)
    r0 = (rw + s * poly(t, 8.24493e-1, -4.0899e-3, 7.6438e-5, -8.2467e-7, 5.3875e-9)
          + s15 * poly(t, -5.72466e-3, 1.0227e-4, -1.6546e-6) + 4.8314e-4 * s * s)
    kw = poly(t, 19652.21, 148.4206, -2.327105, 1.360477e-2, -5.155288e-5)
    k0 = kw + s * poly(t, 54.6746, -0.603459, 1.09987e-2, -6.1670e-5) + s15 * poly(t, 7.944e-2, 1.6483e-2, -5.3009e-4)
    a = (poly(t, 3.239908, 1.43713e-3, 1.16092e-4, -5.77905e-7)
         + s * poly(t, 2.2838e-3, -1.0981e-5, -1.6078e-6) + 1.91075e-4 * s15)
    b = poly(t, 8.50935e-5, -6.12293e-6, 5.2787e-8) + s * poly(t, -9.9348e-7, 2.0816e-8, 9.1697e-10)
    df = df.withColumns({_TMP + "r0": r0, _TMP + "k0": k0, _TMP + "a": a, _TMP + "b": b,
                         _TMP + "bar": p / 10.0})
    bar = F.col(_TMP + "bar")
    kk = F.col(_TMP + "k0") + (F.col(_TMP + "a") + F.col(_TMP + "b") * bar) * bar
    rho = safe_div(F.col(_TMP + "r0"), 1.0 - safe_div(bar, kk))
    return _drop_tmp(df.withColumn(out, rho))


def depth_from_pressure(pres: Column | str, lat: Column | str) -> Column:
    """UNESCO 1983 depth (m) from pressure (dbar) at latitude (degrees)."""
    p, la = col(pres), col(lat)
    x = F.pow(F.sin(la / 57.29578), 2)
    num = p * poly(p, 9.72659, -2.2512e-5, 2.279e-10, -1.82e-15)
    den = 9.780318 * poly(x, 1.0, 5.2788e-3, 2.36e-5) + 1.092e-6 * p
    return safe_div(num, den)


def _gg_scaled_temperature(t: Column) -> Column:
    return F.log(safe_div(298.15 - t, 273.15 + t))


def oxygen_solubility_umol_kg(sal: Column | str, t: Column | str) -> Column:
    """Garcia and Gordon (1992) oxygen solubility in umol/kg (Benson-Krause fit);
    ``t`` is on the scale the fit expects (1.00024 x ITS-90 potential temperature)."""
    s = col(sal)
    y = _gg_scaled_temperature(col(t))
    return F.exp(poly(y, 5.80871, 3.20291, 4.17887, 5.10006, -9.86643e-2, 3.80369)
                 + s * poly(y, -7.01577e-3, -7.70028e-3, -1.13864e-2, -9.51519e-3)
                 - 2.75915e-7 * s * s)


def oxygen_solubility_ml_l(sal: Column | str, t: Column | str) -> Column:
    """Garcia and Gordon (1992) oxygen solubility in mL/L (combined fit)."""
    s = col(sal)
    y = _gg_scaled_temperature(col(t))
    return F.exp(poly(y, 2.00907, 3.22014, 4.0501, 4.94457, -0.256847, 3.88767)
                 + s * poly(y, -6.24523e-3, -7.37614e-3, -1.03410e-2, -8.17083e-3)
                 - 4.88682e-7 * s * s)


def metabolic_index(o2: Column | str, theta68: Column | str) -> Column:
    """Oxygen supply over temperature-dependent demand: o2 / exp(-0.45 eV / kT) / 1e6,
    with T the ITS-90 potential temperature in kelvin."""
    pt = col(theta68) / T68_FACTOR
    return col(o2) / F.exp(-0.45 / (8.617e-5 * (pt + 273.15))) / 1e6
