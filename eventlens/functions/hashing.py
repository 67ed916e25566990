"""The one-hash bitmap offset of a visitor id.

The bitmap unique-visitor jobs hash each user id to one bit position:
start with ``h = 0`` and, for each character of the id written in decimal,
set ``h = (h * 61 + character code) mod bits``.  With ``bits = 2**29`` the ids
1, 12 and 543462 land on 49, 3039 and 398203944.  The fold runs in 64-bit
arithmetic with a modulus at each step, so it never overflows for bit
counts up to 2**32.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Multiplier of the rolling hash over the id's characters.
HASH_MULTIPLIER = 61
#: Default bitmap size in bits (64 MiB of bits).
DEFAULT_BITS = 2**29


def bitmap_offset(user_id: Column | str, bits: int = DEFAULT_BITS) -> Column:
    """Bit position of a user id in a ``bits``-long one-hash bitmap."""
    if not 0 < bits <= 2**32:
        raise ValueError("bits must be in (0, 2**32]")
    col = F.col(user_id) if isinstance(user_id, str) else user_id
    chars = F.split(col.cast("string"), "")
    return F.aggregate(
        chars,
        F.lit(0).cast("long"),
        lambda h, c: F.pmod(h * F.lit(HASH_MULTIPLIER) + F.ascii(c), F.lit(bits).cast("long")),
    )
