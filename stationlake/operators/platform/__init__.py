"""Replay all requests and device events against the snapshot, enforcing all business rules together.

The result is equivalent to processing events sequentially, but there is no natural partition key:
a booking links a user to a pile, and shared piles link every user to every other. The replay
therefore runs in four stages, each built from joins and per-key scans.

``newcomers`` adds the users and piles created in the log, effective from their creation time.
``bids`` computes the lifecycle of each booking and restart, assuming it is accepted. This depends
only on its own order's requests and its own pile's events. ``votes`` determines which are accepted
by evaluating pile, user, coupon and wallet constraints until they converge. ``outcome`` converts
the accepted bookings and restarts into business table and audit log rows.

Events are ordered by ``at``, a struct of microseconds and an id. On equal timestamps, timeouts come
first, then device frames, then restart ack deadlines, then requests.
"""
