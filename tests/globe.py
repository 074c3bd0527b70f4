"""Generate positions at known distances by numerically integrating geodesics, independent of any distance formula."""

import numpy as np

EQUATORIAL_RADIUS = 6_378_137.0
ECCENTRICITY_SQUARED = 0.0066943799901413165
_AXIS_SCALE = np.array([1, 1, 1 / (1 - ECCENTRICITY_SQUARED)])


def to_ecef(latitude, longitude) -> np.ndarray:
    lat_rad, lon_rad = np.broadcast_arrays(np.radians(latitude), np.radians(longitude))
    normal = np.stack(
        [
            np.cos(lat_rad) * np.cos(lon_rad),
            np.cos(lat_rad) * np.sin(lon_rad),
            np.sin(lat_rad),
        ],
        axis=-1,
    )
    return (
        normal
        / _AXIS_SCALE
        * (
            EQUATORIAL_RADIUS / np.sqrt(1 - ECCENTRICITY_SQUARED * np.sin(lat_rad) ** 2)
        )[..., None]
    )


def integrate_geodesic(
    latitude, longitude, bearing, distance_m, steps: int = 2000
) -> tuple[np.ndarray, np.ndarray]:
    """Return the destination latitude and longitude of a geodesic on the ellipsoid, using Runge-Kutta integration."""
    lat_rad, lon_rad, bearing, distance_m = np.broadcast_arrays(
        np.radians(latitude), np.radians(longitude), bearing, distance_m
    )
    east_unit = np.stack([-np.sin(lon_rad), np.cos(lon_rad), 0 * lon_rad], axis=-1)
    north_unit = np.stack(
        [
            -np.sin(lat_rad) * np.cos(lon_rad),
            -np.sin(lat_rad) * np.sin(lon_rad),
            np.cos(lat_rad),
        ],
        axis=-1,
    )
    heading = (
        east_unit * np.sin(bearing)[..., None] + north_unit * np.cos(bearing)[..., None]
    )
    state, step_size = (
        np.stack([to_ecef(np.degrees(lat_rad), np.degrees(lon_rad)), heading]),
        distance_m[..., None] / steps,
    )

    def compute_increment(state):
        normal = state[0] * _AXIS_SCALE
        curvature_factor = (state[1] ** 2 * _AXIS_SCALE).sum(-1, keepdims=True) / (
            normal**2
        ).sum(-1, keepdims=True)
        return step_size * np.stack([state[1], -curvature_factor * normal])

    for _ in range(steps):
        k1 = compute_increment(state)
        k2 = compute_increment(state + k1 / 2)
        k3 = compute_increment(state + k2 / 2)
        state = state + (k1 + 2 * k2 + 2 * k3 + compute_increment(state + k3)) / 6
    x, y, z = np.moveaxis(state[0] * _AXIS_SCALE, -1, 0)
    return np.degrees(np.arctan2(z, np.hypot(x, y))), np.degrees(np.arctan2(y, x))


def scatter(
    rng: np.random.Generator, centre: tuple[float, float], radius_m: float, count: int
) -> np.ndarray:
    """Sample positions uniformly within a circle and return them as (latitude, longitude) rows."""
    return np.column_stack(
        integrate_geodesic(
            *centre,
            rng.uniform(0, 2 * np.pi, count),
            radius_m * np.sqrt(rng.random(count)),
            20,
        )
    )


def pairwise_within_distance(
    positions: np.ndarray, max_distance_m: float
) -> np.ndarray:
    """Return a boolean matrix marking the pairs of positions within ``max_distance_m``.

    Chord length approximates geodesic distance, so this is only valid for short distances.
    """
    points = to_ecef(*positions.T)
    return np.linalg.norm(points[:, None] - points, axis=-1) <= max_distance_m
