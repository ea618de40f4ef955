"""A restart drill: stop the gated load at its most awkward moment, and let it recover."""

import logging
from collections.abc import Callable, Iterator

from pyspark.errors import StreamingQueryException

from tickgate.sources.topics import Topic
from tickgate.store.folder import Store
from tickgate.streaming.gated_load import GatedLoad, Judged, Sink
from tickgate.streaming.outputs import append_bars, replace_snapshot

log = logging.getLogger(__name__)


class PlannedStop(Exception):
    """Ends a micro-batch on purpose."""


def load_with_injected_failure(
    arrivals: Iterator[object],
    topic: Topic,
    load_into: Callable[[list[Sink]], GatedLoad],
    store: Store,
    checkpoint: str,
) -> bool:
    """Load a whole topic with one stop on the way, and return whether there was occasion for it.

    Each step of ``arrivals`` brings more messages into the topic. Once some progress is saved, the
    job is stopped right after its next append: the snapshot is not yet replaced, the micro-batch
    not committed, and the remaining input waits in the topic. One restart replays that micro-batch
    and goes on. Another finds nothing left to do.
    """

    def load(*interruptions: Sink) -> GatedLoad:
        return load_into([append_bars(store), *interruptions, replace_snapshot(store)])

    def drain(*interruptions: Sink) -> None:
        load(*interruptions).job(topic.stream()).drain(checkpoint)

    def stop(judged: Judged) -> None:
        if judged.any_passed:
            waiting = len(list(arrivals))
            raise PlannedStop(
                f"Restart drill: stopping in {judged.load}, {waiting} more to come"
            )

    try:
        for number, _ in enumerate(arrivals):
            drain(*([stop] if number else []))
        load(stop).finish()
    except (StreamingQueryException, PlannedStop) as failure:
        if PlannedStop.__name__ not in f"{type(failure)} {failure}":
            raise
        log.warning("Stopped between an append and saving its progress; restarting")
        drain()
        load().finish()
        drain()
        return True
    return False
