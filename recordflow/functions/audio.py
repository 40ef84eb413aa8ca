"""Per-file audio helpers run inside Arrow-batched Python tasks: format
sniffing, PCM WAV decoding to a mono signal, and signal statistics.

The format is read from the bytes, never from the file name. Everything else
about recordings (validation, rounding, grading, joins) is Spark expressions.
"""

from __future__ import annotations

import struct

import numpy as np

UNSUPPORTED_CODEC = "unsupported_codec"
DECODE_FAILED = "decode_failed"

# Format tags of a WAV 'fmt ' chunk that mean integer PCM: plain PCM, and the
# extensible form whose sub-format GUID starts with the PCM tag.
_PCM_TAG = 1
_EXTENSIBLE_TAG = 0xFFFE
_SUPPORTED_BITS = (8, 16, 24, 32)


def sniff_other_codec(data: bytes) -> bool:
    """True when the bytes start like a compressed format: MP3 (an ID3 tag
    or an MPEG frame sync), Ogg, Matroska/WebM, or an MP4 'ftyp' box."""
    if data[:3] == b"ID3" or data[:4] == b"OggS" or data[:4] == b"\x1a\x45\xdf\xa3":
        return True
    if len(data) >= 2 and data[0] == 0xFF and (data[1] & 0xE0) == 0xE0:
        return True
    return data[4:8] == b"ftyp"


class DecodeError(ValueError):
    def __init__(self, reason: str):
        super().__init__(reason)
        self.reason = reason


def _chunks(data: bytes):
    pos = 12
    while pos + 8 <= len(data):
        cid, size = data[pos:pos + 4], struct.unpack_from("<I", data, pos + 4)[0]
        body = pos + 8
        yield cid, body, min(size, len(data) - body)
        pos = body + size + (size & 1)


def decode_wav(data: bytes) -> tuple[np.ndarray, int, int]:
    """Decode RIFF/WAVE integer PCM bytes to ``(mono, rate, channels)``.

    Samples are scaled to [-1, 1): 8-bit is unsigned, wider widths signed;
    mono is the mean of the channels. A data chunk that claims more bytes
    than the file holds is read up to the end of the file; trailing bytes
    that do not fill a frame are ignored. Raises :class:`DecodeError`."""
    if data is None or len(data) == 0:
        raise DecodeError(DECODE_FAILED)
    if len(data) < 12 or data[:4] != b"RIFF" or data[8:12] != b"WAVE":
        raise DecodeError(UNSUPPORTED_CODEC if sniff_other_codec(data) else DECODE_FAILED)
    fmt = None
    frames = None
    for cid, body, size in _chunks(data):
        if cid == b"fmt " and size >= 16:
            tag, channels, rate, _, _, bits = struct.unpack_from("<HHIIHH", data, body)
            if tag == _EXTENSIBLE_TAG and size >= 26:
                tag = struct.unpack_from("<H", data, body + 24)[0]
            fmt = (tag, channels, rate, bits)
        elif cid == b"data" and fmt is not None and frames is None:
            frames = (body, size)
    if fmt is None or frames is None:
        raise DecodeError(DECODE_FAILED)
    tag, channels, rate, bits = fmt
    if tag != _PCM_TAG or bits not in _SUPPORTED_BITS or channels < 1 or rate < 1:
        raise DecodeError(DECODE_FAILED)
    width = bits // 8
    body, size = frames
    n_frames = size // (width * channels)
    raw = np.frombuffer(data, dtype=np.uint8, count=n_frames * width * channels, offset=body)
    if bits == 8:
        samples = (raw.astype(np.float64) - 128.0) / 128.0
    elif bits == 24:
        b = raw.reshape(-1, 3).astype(np.int32)
        v = b[:, 0] | (b[:, 1] << 8) | (b[:, 2] << 16)
        v = np.where(v >= 1 << 23, v - (1 << 24), v)
        samples = v.astype(np.float64) / float(1 << 23)
    else:
        dtype = "<i2" if bits == 16 else "<i4"
        samples = raw.view(dtype).astype(np.float64) / float(1 << (bits - 1))
    mono = samples.reshape(n_frames, channels).mean(axis=1) if n_frames else np.zeros(0)
    return mono, rate, channels


def rms(signal: np.ndarray) -> float:
    """Root mean square; 0 for an empty signal."""
    return float(np.sqrt(np.mean(np.square(signal)))) if len(signal) else 0.0


def background_rms(signal: np.ndarray, rate: int, seconds: float = 0.2) -> float:
    """RMS of the quietest stretch of ``seconds``: the background noise of a recording
    with a pause of that length. A shorter signal is one stretch."""
    size = min(max(int(rate * seconds), 1), len(signal))
    if not size:
        return 0.0
    sums = np.concatenate(([0.0], np.cumsum(np.square(signal))))
    return float(np.sqrt(max((sums[size:] - sums[:-size]).min(), 0.0) / size))


def band_limited_rms(signal: np.ndarray, rate: int, target_rate: int) -> float:
    """RMS of ``signal`` after ideal band-limited resampling to
    ``target_rate``.

    Ideal resampling keeps every frequency below the lower of the two
    Nyquist frequencies and scales the spectrum with the length, so the
    mean square of the result equals the mean square of the kept part of the
    spectrum (Parseval). Nothing is removed when upsampling."""
    n = len(signal)
    if n == 0:
        return 0.0
    if target_rate >= rate:
        return rms(signal)
    spectrum = np.fft.rfft(signal)
    power = np.abs(spectrum) ** 2
    weights = np.full(len(power), 2.0)
    weights[0] = 1.0
    if n % 2 == 0:
        weights[-1] = 1.0
    freqs = np.arange(len(power)) * (rate / n)
    cutoff = target_rate / 2.0
    keep = np.where(freqs < cutoff, 1.0, np.where(freqs == cutoff, 0.5, 0.0))
    energy = float(np.sum(weights * keep * power)) / n
    return float(np.sqrt(max(energy, 0.0) / n))
