"""NumPy pixel kernels that run inside Arrow-batched UDFs on executors.

A raster is a ``uint8`` array of shape (height, width, channels), row-major and
channel-interleaved, RGB(A) order. Decoding covers 8-bit PNG (grey, RGB, RGBA,
all five row filters, no interlace) and binary PGM (P5, maxval 255).
"""

from __future__ import annotations

import functools
import math
import struct
import zlib

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
PNG_CHANNELS = {0: 1, 2: 3, 6: 4}


class DecodeError(ValueError):
    pass


def sniff_format(data: bytes) -> str | None:
    if data[:8] == PNG_SIGNATURE:
        return "png"
    if data[:2] == b"P5":
        return "pgm"
    return None


def _unfilter_diagonals(rows: np.ndarray, width: int, height: int, bpp: int) -> np.ndarray:
    """Undo row filters that look at pixels to the left and above.

    Pixels on a diagonal from top right to bottom left depend on earlier diagonals only, so
    each diagonal is computed at once. Row ``t`` of ``skew`` holds diagonal ``t``, by image row.
    """
    y, x = np.arange(height)[:, None], np.arange(width)[None, :]
    skew = np.zeros((width + height + 1, height + 1, bpp), np.int16)
    line = np.zeros_like(skew)
    line[x + y + 2, y + 1] = rows[:, 1:].reshape(height, width, bpp)
    sub, up, mean, paeth = ((rows[:, 0] == k).astype(np.int16)[:, None] for k in (1, 2, 3, 4))
    for t in range(width + height - 1):
        low, high = max(0, t - width + 1), min(height, t + 1)
        k = slice(low, high)
        a, b, c = skew[t + 1, low + 1:high + 1], skew[t + 1, low:high], skew[t, low:high]
        to_a, to_b = np.abs(b - c), np.abs(a - c)
        to_c = np.abs(a + b - 2 * c)
        nearest = np.where((to_a <= to_b) & (to_a <= to_c), a, np.where(to_b <= to_c, b, c))
        guess = sub[k] * a + up[k] * b + mean[k] * ((a + b) >> 1) + paeth[k] * nearest
        skew[t + 2, low + 1:high + 1] = (line[t + 2, low + 1:high + 1] + guess) & 0xFF
    return skew[x + y + 2, y + 1].astype(np.uint8).reshape(height, width * bpp)


def _unfilter(raw: bytes, width: int, height: int, bpp: int) -> np.ndarray:
    stride = width * bpp
    if len(raw) != height * (stride + 1):
        raise DecodeError("image data does not fit the size in the header")
    rows = np.frombuffer(raw, dtype=np.uint8).reshape(height, stride + 1)
    if rows[:, 0].max() > 4:
        raise DecodeError(f"bad filter type {rows[:, 0].max()}")
    if rows[:, 0].max() > 2:
        return _unfilter_diagonals(rows, width, height, bpp)
    out = np.zeros((height, stride), dtype=np.uint8)
    prev = np.zeros(stride, dtype=np.uint8)
    for y in range(height):
        ftype, line = rows[y, 0], rows[y, 1:]
        if ftype == 0:
            cur = line
        elif ftype == 1:
            cur = (np.cumsum(line.reshape(width, bpp).astype(np.int64), axis=0) % 256).astype(np.uint8).reshape(stride)
        else:
            cur = line + prev
        out[y] = cur
        prev = cur
    return out


def decode_png(data: bytes) -> np.ndarray:
    pos, width, height, channels = 8, None, None, None
    idat = []
    ended = False
    while pos + 8 <= len(data):
        (length,) = struct.unpack(">I", data[pos:pos + 4])
        ctype = data[pos + 4:pos + 8]
        body = data[pos + 8:pos + 8 + length]
        if len(body) < length or pos + 12 + length > len(data):
            raise DecodeError("truncated chunk")
        if zlib.crc32(ctype + body) != int.from_bytes(data[pos + 8 + length:pos + 12 + length], "big"):
            raise DecodeError("bad chunk checksum")
        if ctype == b"IHDR":
            width, height, depth, color, _, _, interlace = struct.unpack(">IIBBBBB", body)
            if depth != 8 or color not in PNG_CHANNELS or interlace != 0:
                raise DecodeError(f"unsupported png (depth {depth}, colour type {color}, interlace {interlace})")
            channels = PNG_CHANNELS[color]
        elif ctype == b"IDAT":
            idat.append(body)
        elif ctype == b"IEND":
            ended = True
            break
        pos += 12 + length
    if width is None:
        raise DecodeError("missing header")
    if not ended:
        raise DecodeError("truncated png")
    try:
        raw = zlib.decompress(b"".join(idat))
    except zlib.error as exc:
        raise DecodeError(f"corrupt image data: {exc}") from None
    if width == 0 or height == 0:
        raise DecodeError("empty raster")
    return _unfilter(raw, width, height, channels).reshape(height, width, channels)


def decode_pgm(data: bytes) -> np.ndarray:
    fields, pos = [], 2
    while len(fields) < 3:
        while pos < len(data) and data[pos:pos + 1].isspace():
            pos += 1
        if data[pos:pos + 1] == b"#":
            while pos < len(data) and data[pos:pos + 1] not in (b"\n", b"\r"):
                pos += 1
            continue
        start = pos
        while pos < len(data) and not data[pos:pos + 1].isspace():
            pos += 1
        if start == pos:
            raise DecodeError("truncated pgm header")
        try:
            fields.append(int(data[start:pos]))
        except ValueError:
            raise DecodeError("bad pgm header") from None
    width, height, maxval = fields
    if maxval != 255 or width <= 0 or height <= 0:
        raise DecodeError(f"unsupported pgm (maxval {maxval})")
    pos += 1
    need = width * height
    if len(data) - pos < need:
        raise DecodeError("truncated pgm")
    return np.frombuffer(data, dtype=np.uint8, count=need, offset=pos).reshape(height, width, 1)


def decode(data: bytes | None) -> np.ndarray:
    """Decode image bytes to a (h, w, c) uint8 raster or raise DecodeError."""
    if data is None or len(data) == 0:
        raise DecodeError("empty file")
    fmt = sniff_format(data)
    if fmt == "png":
        return decode_png(data)
    if fmt == "pgm":
        return decode_pgm(data)
    raise DecodeError("unknown format")


def colour_histogram(img: np.ndarray, blocks: int = 4) -> np.ndarray:
    """Share of pixels per colour-space block: bin = r*b//256 + b*(g*b//256) + b*b*(b*b//256)."""
    if img.shape[2] < 3:
        raise DecodeError("one channel image has no colour histogram")
    px = img[:, :, :3].reshape(-1, 3).astype(np.int64)
    q = px * blocks // 256
    bins = q[:, 0] + blocks * q[:, 1] + blocks * blocks * q[:, 2]
    counts = np.bincount(bins, minlength=blocks ** 3).astype(np.float64)
    return counts / px.shape[0]


def resize_nearest(img: np.ndarray, width: int, height: int) -> np.ndarray:
    """Point sampling: source x = ((2x+1)*w) div (2W), likewise for y."""
    h, w = img.shape[:2]
    sx = ((2 * np.arange(width) + 1) * w) // (2 * width)
    sy = ((2 * np.arange(height) + 1) * h) // (2 * height)
    return img[sy][:, sx]


def fit_size(w: int, h: int, box_w: int, box_h: int) -> tuple[int, int]:
    """Size after shrinking to fit a box with the aspect ratio kept; never enlarges."""
    if w <= box_w and h <= box_h:
        return w, h
    if w * box_h >= h * box_w:
        return box_w, max(1, math.floor(h * box_w / w + 0.5))
    return max(1, math.floor(w * box_h / h + 0.5)), box_h


def to_grey(img: np.ndarray) -> np.ndarray:
    """Luma (299 R + 587 G + 114 B + 500) div 1000; one-channel images unchanged."""
    if img.shape[2] == 1:
        return img
    p = img[:, :, :3].astype(np.int64)
    return ((299 * p[:, :, 0] + 587 * p[:, :, 1] + 114 * p[:, :, 2] + 500) // 1000).astype(np.uint8)[:, :, None]


def _gauss_kernel(sigma: float) -> np.ndarray:
    r = max(1, int(math.ceil(3 * sigma)))
    x = np.arange(-r, r + 1, dtype=np.float64)
    k = np.exp(-(x * x) / (2 * sigma * sigma))
    return k / k.sum()


def _convolve_axis(a: np.ndarray, k: np.ndarray, axis: int) -> np.ndarray:
    r = len(k) // 2
    pad = [(0, 0)] * a.ndim
    pad[axis] = (r, r)
    p = np.pad(a, pad, mode="edge")
    out = np.zeros_like(a, dtype=np.float64)
    n = a.shape[axis]
    for i, kv in enumerate(k):
        out += kv * np.take(p, np.arange(i, i + n), axis=axis)
    return out


def gaussian_blur(img: np.ndarray, radius: float = 2.0) -> np.ndarray:
    """Separable Gaussian per channel, sigma = radius, edges clamped, rounded to nearest."""
    k = _gauss_kernel(radius)
    f = _convolve_axis(_convolve_axis(img.astype(np.float64), k, 0), k, 1)
    return np.clip(np.floor(f + 0.5), 0, 255).astype(np.uint8)


def _lanczos(x: np.ndarray, a: int = 3) -> np.ndarray:
    out = np.sinc(x) * np.sinc(x / a)
    out[np.abs(x) >= a] = 0.0
    return out


@functools.lru_cache(maxsize=4096)
def _resample_matrix(src: int, dst: int, a: int = 3) -> np.ndarray:
    """Weights (dst x src) of Lanczos-a resampling; the support widens when shrinking.

    Cached per size pair: a corpus holds few distinct sizes, so each matrix is built
    once per worker.
    """
    scale = src / dst
    stretch = max(scale, 1.0)
    centers = (np.arange(dst) + 0.5) * scale
    dist = (np.arange(src)[None, :] + 0.5 - centers[:, None])
    m = _lanczos(dist / stretch, a)
    sums = m.sum(axis=1)
    empty = sums == 0
    if empty.any():
        m[empty, np.argmin(np.abs(dist[empty]), axis=1)] = 1.0
        sums = m.sum(axis=1)
    m = m / sums[:, None]
    m.setflags(write=False)
    return m


def resize_antialias(img: np.ndarray, width: int, height: int) -> np.ndarray:
    """Lanczos-3 resize to an exact size (aspect ratio ignored), two matrix products per channel."""
    h, w, c = img.shape
    my, mx = _resample_matrix(h, height), _resample_matrix(w, width)
    rows = (my @ img.reshape(h, w * c).astype(np.float64)).reshape(height, w, c)
    out = np.einsum("xw,ywc->yxc", mx, rows, optimize=True)
    return np.clip(np.floor(out + 0.5), 0, 255).astype(np.uint8)


SEAM_PIXELS = 1 << 17  # padded pixels whose seams are searched together


def _remove_vertical_seams(grey: np.ndarray, source: np.ndarray, heights: np.ndarray, widths: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``grey`` and ``source`` after each picture lost its cheapest vertical seams, one at a time, down to its target width.

    Both are (pictures, height, width), padded below and to the right.
    """
    order = np.argsort(targets - widths, kind="stable")  # those that lose most come first, so the others drop out at the end
    grey, source, heights, widths, targets = grey[order], source[order], heights[order], widths[order].copy(), targets[order]
    while n := int(np.count_nonzero(widths > targets)):
        wide, each, last = int(widths[:n].max()), np.arange(n), heights[:n] - 1
        g = grey[:n, :, :wide]
        dx, dy = np.zeros(g.shape), np.zeros(g.shape)
        dx[:, :, :-1] = np.abs(np.diff(g, axis=2))
        dy[:, :-1] = np.abs(np.diff(g, axis=1))
        dx[each, :, widths[:n] - 1] = 0
        dy[each, last] = 0
        cost = np.full((n, g.shape[1], wide + 2), np.inf)  # one column more on each side
        inside = np.arange(wide) < widths[:n, None]
        cost[:, :, 1:-1] = np.where(inside[:, None], dx + dy, np.inf)
        for y in range(1, g.shape[1]):
            above = cost[:, y - 1]
            cost[:, y, 1:-1] += np.minimum(np.minimum(above[:, :-2], above[:, 1:-1]), above[:, 2:])
        x = start = np.argmin(cost[each, last, 1:-1], axis=1)
        seam = np.empty((n, g.shape[1], 1), np.int64)
        for y in range(g.shape[1] - 1, -1, -1):
            step = np.argmin(cost[each[:, None], y, x[:, None] + np.arange(3)], axis=1) - 1
            x = np.where(y < last, x + step, start)
            seam[:, y, 0] = x
        after = np.arange(wide - 1) >= seam
        for a in (grey, source):
            a[:n, :, :wide - 1] = np.where(after, a[:n, :, 1:wide], a[:n, :, :wide - 1])
        widths[:n] -= 1
    back = np.argsort(order)
    return grey[back], source[back]


def seam_carve_all(images: list[np.ndarray], sizes: list[tuple[int, int]]) -> list[np.ndarray]:
    """Content-aware shrink of each image to its (width, height) by removing minimum-energy seams (Avidan and Shamir, 2007).

    Dimensions already at or below the target are left as they are. Images of similar size are carved
    together, which gives each the same result as alone.
    """
    out: list = [None] * len(images)
    order = sorted(range(len(images)), key=lambda i: images[i].shape)
    while order:
        high = wide = 0
        group = []
        while order:
            h, w = images[order[-1]].shape[:2]
            high, wide = max(high, h), max(wide, w)
            if group and (len(group) + 1) * high * wide > SEAM_PIXELS:
                break
            group.append(order.pop())
        heights, widths = np.array([images[i].shape[:2] for i in group]).T
        high, wide = int(heights.max()), int(widths.max())
        target_w, target_h = np.maximum(1, np.array([sizes[i] for i in group])).T
        grey, source = np.zeros((len(group), high, wide), np.int16), np.zeros((len(group), high, wide), np.int64)
        for k, i in enumerate(group):
            h, w = images[i].shape[:2]
            grey[k, :h, :w] = to_grey(images[i])[:, :, 0]
            source[k, :h, :w] = np.arange(h * w).reshape(h, w)
        grey, source = _remove_vertical_seams(grey, source, heights, widths, target_w)
        widths = np.minimum(widths, target_w)
        _, source = _remove_vertical_seams(grey.transpose(0, 2, 1), source.transpose(0, 2, 1), widths, heights, target_h)
        source, heights = source.transpose(0, 2, 1), np.minimum(heights, target_h)
        for k, i in enumerate(group):
            out[i] = images[i].reshape(-1, images[i].shape[2])[source[k, :heights[k], :widths[k]]]
    return out


def seam_carve(img: np.ndarray, width: int, height: int) -> np.ndarray:
    """One image after ``seam_carve_all``."""
    return seam_carve_all([img], [(width, height)])[0]


# Oriented FAST corners with Harris ranking and steered binary descriptors
# (Rublee et al., 2011; Calonder et al., 2010).

FAST_CIRCLE = [(0, -3), (1, -3), (2, -2), (3, -1), (3, 0), (3, 1), (2, 2), (1, 3),
               (0, 3), (-1, 3), (-2, 2), (-3, 1), (-3, 0), (-3, -1), (-2, -2), (-1, -3)]
PATCH_RADIUS = 7
DESCRIPTOR_BITS = 256
PAIR_SEED = 20110611


def _fast_mask(g: np.ndarray, threshold: int, arc: int = 9) -> np.ndarray:
    h, w = g.shape
    gi = g.astype(np.int16)
    core = gi[3:h - 3, 3:w - 3]
    ring = np.stack([gi[3 + dy:h - 3 + dy, 3 + dx:w - 3 + dx] for dx, dy in FAST_CIRCLE])
    found = np.zeros(core.shape, dtype=bool)
    for sign in (1, -1):
        hit = (sign * (ring - core)) > threshold
        twice = np.concatenate([hit, hit[:arc - 1]], axis=0)
        run = np.zeros(core.shape, dtype=np.int16)
        for k in range(twice.shape[0]):
            run = np.where(twice[k], run + 1, 0)
            found |= run >= arc
    mask = np.zeros((h, w), dtype=bool)
    mask[3:h - 3, 3:w - 3] = found
    return mask


def _box_sum(a: np.ndarray, r: int) -> np.ndarray:
    p = np.pad(a, r, mode="edge")
    c = np.cumsum(np.cumsum(p, axis=0), axis=1)
    c = np.pad(c, ((1, 0), (1, 0)))
    n = 2 * r + 1
    return c[n:, n:] - c[:-n, n:] - c[n:, :-n] + c[:-n, :-n]


def _harris(g: np.ndarray, k: float = 0.04) -> np.ndarray:
    f = g.astype(np.float64) / 255.0
    dx = np.zeros_like(f)
    dy = np.zeros_like(f)
    dx[:, 1:-1] = (f[:, 2:] - f[:, :-2]) / 2
    dy[1:-1, :] = (f[2:, :] - f[:-2, :]) / 2
    sxx, syy, sxy = _box_sum(dx * dx, 3), _box_sum(dy * dy, 3), _box_sum(dx * dy, 3)
    return sxx * syy - sxy * sxy - k * (sxx + syy) ** 2


def detect_keypoints(img: np.ndarray, threshold: int = 20, border: int = PATCH_RADIUS + 2) -> list[tuple]:
    """Oriented FAST-9 corners of the grey image: (x, y, response, angle in degrees).

    Corners are kept after 3x3 non-maximum suppression of the Harris response among
    neighbouring corners (ties keep both), at
    least ``border`` pixels from the edge; the angle is that of the intensity
    centroid of the surrounding disc.
    """
    g = to_grey(img)[:, :, 0]
    h, w = g.shape
    if h < 2 * border + 1 or w < 2 * border + 1:
        return []
    mask = _fast_mask(g, threshold)
    resp = _harris(g)
    cand = np.where(mask, resp, -np.inf)
    padded = np.pad(cand, 1, mode="constant", constant_values=-np.inf)
    neigh = np.max(np.stack([padded[1 + dy:h + 1 + dy, 1 + dx:w + 1 + dx]
                             for dy in (-1, 0, 1) for dx in (-1, 0, 1) if dx or dy]), axis=0)
    mask &= resp >= neigh
    mask[:border, :] = False
    mask[-border:, :] = False
    mask[:, :border] = False
    mask[:, -border:] = False
    ys, xs = np.nonzero(mask)
    r = PATCH_RADIUS
    oy, ox = np.mgrid[-r:r + 1, -r:r + 1]
    disc = (ox * ox + oy * oy) <= r * r
    gf = g.astype(np.float64)
    out = []
    for y, x in zip(ys.tolist(), xs.tolist()):
        patch = gf[y - r:y + r + 1, x - r:x + r + 1] * disc
        angle = math.degrees(math.atan2(float((patch * oy).sum()), float((patch * ox).sum()))) % 360.0
        out.append((int(x), int(y), float(resp[y, x]), float(angle)))
    return out


def sampling_pairs(bits: int = DESCRIPTOR_BITS, radius: int = PATCH_RADIUS, seed: int = PAIR_SEED) -> np.ndarray:
    """Fixed test-point pairs (bits x 4: x1, y1, x2, y2) drawn from a seeded isotropic Gaussian."""
    rng = np.random.default_rng(seed)
    pts = np.clip(np.rint(rng.normal(0.0, radius / 2.0, size=(bits, 4))), -radius, radius)
    return pts.astype(np.int64)


def _rotate(px: np.ndarray, py: np.ndarray, a: float) -> tuple[np.ndarray, np.ndarray]:
    ca, sa = math.cos(a), math.sin(a)
    return np.rint(ca * px - sa * py), np.rint(sa * px + ca * py)


def describe_keypoints(img: np.ndarray, keypoints: list[tuple], steered: bool = True) -> list[bytes]:
    """32-byte binary descriptors: bit i is 1 when the smoothed grey value at the
    (rotated) first test point is below that at the second."""
    g = gaussian_blur(to_grey(img), 1.0)[:, :, 0].astype(np.int64)
    h, w = g.shape
    pairs = sampling_pairs()
    out = []
    for x, y, _, angle in keypoints:
        a = math.radians(angle) if steered else 0.0
        x1, y1 = _rotate(pairs[:, 0], pairs[:, 1], a)
        x2, y2 = _rotate(pairs[:, 2], pairs[:, 3], a)
        xa = np.clip(x + x1, 0, w - 1).astype(np.int64)
        ya = np.clip(y + y1, 0, h - 1).astype(np.int64)
        xb = np.clip(x + x2, 0, w - 1).astype(np.int64)
        yb = np.clip(y + y2, 0, h - 1).astype(np.int64)
        bits = (g[ya, xa] < g[yb, xb]).astype(np.uint8)
        out.append(np.packbits(bits).tobytes())
    return out
