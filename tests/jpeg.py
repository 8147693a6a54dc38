"""A plain reader of JPEG headers to compare with."""


def jpeg_size(blob: bytes):
    """(height, width) from the first frame header, or None."""
    rest = blob[2:]
    while len(rest) >= 2 and rest[0] == 0xFF:
        if rest[1] in (0xC0, 0xC1, 0xC2):
            return (int.from_bytes(rest[5:7], "big"), int.from_bytes(rest[7:9], "big")) if len(rest) >= 9 else None
        size = int.from_bytes(rest[2:4], "big")
        if len(rest) < 4 or size < 2:
            return None
        rest = rest[2 + size :]
    return None
