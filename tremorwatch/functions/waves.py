"""NumPy routines for a single short waveform. Spark segments and distributes the waveforms.

A waveform is an array with a row per sample and the columns x (vertical), y and z.
"""

from __future__ import annotations

import numpy as np

# Far below the square of a sensor's resolution; keeps the logarithm finite for a zero signal.
_ENERGY_FLOOR = 1e-9

# A sample that exceeds the local median amplitude by this factor is a spike, not ground motion.
_SPIKE_FACTOR = 20

# A phase must last this many samples and raise the energy of some component by this ratio.
_MIN_PHASE_SAMPLES = 8
_MIN_JUMP_RATIO = 1.8

# Minimum AIC improvement to accept an onset; stationary noise stays well below it.
_MIN_GAIN = 25.0

# Shaking must last this many samples to serve as the baseline for a later arrival.
_MIN_BACKGROUND_SAMPLES = 96


def remove_offset_and_spikes(waveform: np.ndarray) -> np.ndarray:
    """Remove each axis's DC offset and zero out isolated spikes caused by sensor clipping."""
    centred = waveform - np.median(waveform, axis=0)
    amplitude = np.abs(centred)
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(amplitude.max(axis=1), 4, "reflect"), 9
    )
    return np.where(
        amplitude > _SPIKE_FACTOR * np.median(windows, axis=1)[:, None], 0.0, centred
    )


def split_energy(waveform: np.ndarray) -> np.ndarray:
    """Return each sample's vertical and horizontal energy as two columns."""
    squares = waveform**2
    return (
        np.column_stack([squares[:, 0], squares[:, 1] + squares[:, 2]]) + _ENERGY_FLOOR
    )


def _aic(*segments: np.ndarray) -> float:
    """Return the Akaike information criterion, up to a constant, of constant-variance segments."""
    return sum(len(energy) * np.log(energy.mean(axis=0)).sum() for energy in segments)


def _find_best_onset(energy: np.ndarray) -> int | None:
    """Return the sample index of the most likely step up in energy, or None if there is none.

    Uses Maeda's (1985) picker: choose the split into two segments that minimises the AIC.
    """
    n_samples = len(energy)
    splits = np.arange(_MIN_PHASE_SAMPLES, n_samples - _MIN_PHASE_SAMPLES + 1)
    if not len(splits):
        return None
    cumsum = energy.cumsum(axis=0)
    mean_before = cumsum[splits - 1] / splits[:, None]
    mean_after = np.maximum(
        (cumsum[-1] - cumsum[splits - 1]) / (n_samples - splits)[:, None], _ENERGY_FLOOR
    )
    cost = splits * np.log(mean_before).sum(axis=1) + (n_samples - splits) * np.log(
        mean_after
    ).sum(axis=1)
    cost[~(mean_after >= _MIN_JUMP_RATIO * mean_before).any(axis=1)] = np.inf
    return (
        int(splits[cost.argmin()]) if _aic(energy) - cost.min() >= _MIN_GAIN else None
    )


def _find_all_onsets(energy: np.ndarray) -> list[int]:
    """Find all onsets by binary segmentation and return their sorted sample indexes."""
    onsets, segments = [], [(0, len(energy))]
    for start, end in segments:
        if (onset := _find_best_onset(energy[start:end])) is not None:
            onsets.append(start + onset)
            segments += [(start, start + onset), (start + onset, end)]
    return sorted(onsets)


def _is_p_to_s_transition(
    p_energy: np.ndarray, s_energy: np.ndarray, noise: np.ndarray
) -> bool:
    means = np.array([p_energy.mean(axis=0), s_energy.mean(axis=0)])
    (p_vertical, p_horizontal), (s_vertical, s_horizontal) = np.maximum(
        means - noise, means / 10
    )
    is_stronger = means[1, 1] >= 3 * means[0, 1]
    return is_stronger and p_vertical / p_horizontal >= max(
        0.6, 2.5 * s_vertical / s_horizontal
    )


def _pick_phases_after_baseline(energy: np.ndarray) -> tuple[int | None, int | None]:
    """Pick the P and S onsets that follow a stationary baseline, correcting for its noise level.

    The clearest onset may be either phase, so both cases are tried. P-wave motion is mostly
    vertical and S-wave motion horizontal; without that change only an S onset is returned.
    """
    onset = _find_best_onset(energy)
    if onset is None:
        return None, None
    candidates = []
    for p_onset in (onset, _find_best_onset(energy[:onset])):
        s_delay = None if p_onset is None else _find_best_onset(energy[p_onset:, 1:])
        noise = energy[:p_onset].mean(axis=0)
        if s_delay is not None and _is_p_to_s_transition(
            *np.split(energy[p_onset:], [s_delay]), noise
        ):
            candidates.append(
                (
                    _find_best_onset(energy[: p_onset + s_delay]) or p_onset,
                    p_onset + s_delay,
                )
            )
    return min(
        candidates,
        key=lambda pair: _aic(*np.split(energy, pair)),
        default=(None, onset),
    )


def pick_phases(energy: np.ndarray) -> tuple[int | None, int | None]:
    """Return the P and S onset indexes for an energy series that ends near its peak.

    Machinery noise may precede the earthquake, so every onset is tried as the start of the
    baseline. The best P pick has the largest relative increase in vertical-to-horizontal ratio.
    Without a P pick, the S pick is the largest step in horizontal energy.
    """
    candidates = []
    for start in [0, *_find_all_onsets(energy)]:
        p_onset, s_onset = _pick_phases_after_baseline(energy[start:])
        if s_onset is None or (
            start and (p_onset or s_onset) < _MIN_BACKGROUND_SAMPLES
        ):
            continue
        noise, phase = np.split(
            energy[start : p_onset and start + s_onset], [p_onset or s_onset]
        )
        (noise_vertical, noise_horizontal), (vertical, horizontal) = noise.mean(
            axis=0
        ), phase.mean(axis=0)
        score = (
            vertical / horizontal * noise_horizontal / noise_vertical
            if p_onset
            else horizontal - noise_horizontal
        )
        candidates.append(
            (
                (p_onset is not None, score),
                (p_onset and start + p_onset, start + s_onset),
            )
        )
    return max(
        candidates, key=lambda candidate: candidate[0], default=(None, (None, None))
    )[1]


def moving_average(values: np.ndarray, width: int) -> np.ndarray:
    """Return the centred moving average over ``width`` samples, padding with the edge values."""
    padded = np.pad(values, (width // 2, (width - 1) // 2), "edge")
    return np.convolve(padded, np.full(width, 1 / width), "valid")
