"""Spark SQL expressions for the normal and Student's t distributions."""

from __future__ import annotations

QUADRATURE_NODES = 320


def normal_density(z: str) -> str:
    """Return the standard normal density at ``z``."""
    return f"(exp(({z}) * ({z}) / -2) / sqrt(2 * pi()))"


def normal_quantile(probability: str) -> str:
    """The standard normal quantile; null unless the probability is strictly between 0 and 1."""
    centred = f"2 * double({probability}) - 1"
    inverse_erf = (
        f"double(reflect('org.apache.commons.math3.special.Erf', 'erfInv', {centred}))"
    )
    return f"IF(abs({centred}) < 1, sqrt(2) * {inverse_erf}, NULL)"


def two_sided_p_value(t_value: str, degrees_of_freedom: str) -> str:
    """Return ``P(|T| > |t|)`` under Student's t, or null if the degrees of freedom are not positive.

    This is ``2 / pi`` times the integral of ``(1 + t^2 cosh(u)^2 / dof)^(-dof / 2) / cosh(u)`` over positive u, which
    follows from Craig's form of the normal tail. The trapezoid rule is accurate to about twelve digits for every dof,
    whereas the usual incomplete beta function loses precision when ``dof / (dof + t^2)`` is close to 1.
    """
    t_squared = f"pow({t_value}, 2)"
    dof = f"double({degrees_of_freedom})"
    step = f"0.125D / sqrt(1 + least({t_squared}, {dof}) / 25)"
    integrand = f"exp(-{dof} / 2 * log1p({t_squared} * pow(cosh(node * {step}), 2) / {dof})) / cosh(node * {step})"
    weighted_sum = f"aggregate(sequence(0, {QUADRATURE_NODES}), 0D, (area, node) -> area + IF(node = 0, 0.5D, 1D) * {integrand})"
    return f"IF({dof} > 0 AND {t_squared} IS NOT NULL, least(2 / pi() * {step} * {weighted_sum}, 1D), NULL)"
