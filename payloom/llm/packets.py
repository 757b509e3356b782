"""Shuffle 8-byte records between numbered row groups, batching many records into each packet row.

With direct routing, each group sends one packet to every other group. With millions of groups, a packet would
hold only about one record, so relays are used instead: each of n groups writes to only sqrt(n) relays, and
each relay to sqrt(n) receivers. This costs a second shuffle and produces identical output.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from payloom.llm.arrays import RaggedArray, run_bounds
from payloom.llm.batches import Columns, group_round_robin, apply_per_group

# Above this group count, a million records would average fewer than 16 records per packet.
MOST_DIRECT_GROUPS = 1 << 16


@dataclass(frozen=True)
class DirectRoute:
    """Single-shuffle routing with one packet per (sender, receiver) pair."""

    groups: int
    schema = "sender int, receiver int, records binary"

    def pack(self, sender: int, receivers: np.ndarray, records: np.ndarray) -> Columns:
        """Build one group's outgoing packets. Records must be sorted by receiver."""
        return _build_packets(sender, receivers, records=records)

    def deliver(self, packets_df: DataFrame) -> GroupedData:
        return group_round_robin(packets_df, "receiver", self.groups)

    def unpack(self, packets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the senders and records received by one group, sorted by sender and then by send order."""
        return _unpack_payloads(packets.sort_by("sender"))


@dataclass(frozen=True)
class RelayedRoute:
    """Two-shuffle routing that splits groups into bands of `width`, with one relay per ordered pair of bands.

    `places` holds each record's offset within a band: the receiver's on the first hop, the sender's on the second.
    """

    width: int
    schema = f"{DirectRoute.schema}, places binary"

    def pack(self, sender: int, receivers: np.ndarray, records: np.ndarray) -> Columns:
        bands, offsets = np.divmod(receivers, self.width)
        relays = sender - sender % self.width + bands
        return _build_packets(
            sender, relays, records=records, places=offsets.astype(np.uint16)
        )

    def deliver(self, packets_df: DataFrame) -> GroupedData:
        hop = DirectRoute(self.width**2)
        return hop.deliver(
            apply_per_group(hop.deliver(packets_df), self._relay, self.schema)
        )

    def unpack(self, packets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        relays, records = _unpack_payloads(packets)
        senders = relays - relays % self.width + _unpack_receiver_offsets(packets)
        order = np.argsort(senders, kind="stable")
        return senders[order], records[order]

    def _relay(self, packets: pa.Table) -> Columns:
        relay = get_receiver(packets)
        offsets = _unpack_receiver_offsets(packets)
        order = np.argsort(offsets, kind="stable")
        senders, records = (values[order] for values in _unpack_payloads(packets))
        receivers = relay % self.width * self.width + offsets[order].astype(np.int64)
        return _build_packets(
            relay,
            receivers,
            records=records,
            places=(senders % self.width).astype(np.uint16),
        )


Route = DirectRoute | RelayedRoute


def choose_route(num_groups: int) -> Route:
    return (
        DirectRoute(num_groups)
        if num_groups <= MOST_DIRECT_GROUPS
        else RelayedRoute(math.isqrt(num_groups - 1) + 1)
    )


def get_receiver(packets: pa.Table) -> int:
    return packets["receiver"][0].as_py()


def _build_packets(
    sender: int, receivers: np.ndarray, **payloads: np.ndarray
) -> Columns:
    bounds = run_bounds(receivers)
    return {
        "sender": np.full(len(bounds) - 1, sender, np.int32),
        "receiver": receivers[bounds[:-1]].astype(np.int32),
        **{
            name: RaggedArray(values, bounds).to_binary()
            for name, values in payloads.items()
        },
    }


def _unpack_payloads(packets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    payloads = RaggedArray.of_bytes(packets["records"])
    senders = np.repeat(
        packets["sender"].to_numpy().astype(np.uint64), payloads.lengths // 8
    )
    return senders, payloads.values.view(np.uint64)


def _unpack_receiver_offsets(packets: pa.Table) -> np.ndarray:
    return RaggedArray.of_bytes(packets["places"]).values.view(np.uint16)
