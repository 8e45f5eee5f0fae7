"""Which events belong to customers who asked to be erased?"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, functions as F

from shopflow.functions.text import strip_unicode
from shopflow.operators.behaviour import linked_groups

PERSONAL_FIELDS = ["device_id", "user_id_db", "email_address", "ip"]


class Links:
    """Digests of what links an event to a person: its device, its login id and its e-mail address.

    The groups of linked people are worked out in stored steps. These hold digests only, made with a random
    salt that is never stored, so that no copy of the erased values is left there. The steps move little
    else than digests, so these are kept short: 16 bytes still tell any number of people apart.
    """

    def __init__(self):
        self.salt = secrets.token_hex(16)

    @staticmethod
    def _short(text: Column) -> Column:
        return F.unhex(F.substring(F.sha2(text, 256), 1, 32))

    def _digest(self, kind: str, value: Column) -> Column:
        return self._short(F.concat(F.lit(f"{self.salt}{kind}:"), value))

    def of_event(self) -> Column:
        email = F.lower(strip_unicode(F.col("email_address")))
        return F.array_compact(F.array(self._digest("device", F.col("device_id")), self.login(), self._digest("email", F.when(email != "", email))))

    def login(self) -> Column:
        return self._digest("login", F.col("user_id_db"))

    def person(self) -> Column:
        """One value for all events with the same links; events without any are each on their own."""
        links = self.of_event()
        return F.when(F.size(links) > 0, self._short(F.array_join(F.transform(links, F.hex), " "))).otherwise(F.concat_ws("/", "partition", "offset").cast("binary"))


def people_to_erase(events: DataFrame, requests: DataFrame, links: Links) -> DataFrame:
    """The persons (see `Links.person`) with a requested login id, or linked to one however indirectly.

    ``requests`` holds the column user_id_db.
    """
    people = events.select(links.person().alias("person"), F.explode(links.of_event()).alias("node")).distinct().checkpoint()
    groups = linked_groups(people, people, "person")
    asked = people.join(requests.select(links.login().alias("node")).distinct(), "node", "left_semi").select("person")
    return groups.join(groups.join(asked, "person", "left_semi").select("label").distinct(), "label", "left_semi").select("person")


def without_personal_data(events: DataFrame, people: DataFrame, links: Links) -> DataFrame:
    """The same events, those of ``people`` without personal data and marked as ``erased``."""
    flagged = events.withColumn("person", links.person()).join(people.distinct().withColumn("asked", F.lit(True)), "person", "left")
    gone = F.col("asked").isNotNull()
    texts = {name: F.when(~gone, F.col(name)) for name in PERSONAL_FIELDS}
    return flagged.withColumns({**texts, "erased": F.col("erased") | gone}).select(events.columns)
