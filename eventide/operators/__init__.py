"""Reusable DataFrame -> DataFrame building blocks.

* ``scan``       - skew-safe running aggregates, positions and neighbour rows.
* ``windows``    - tumbling, hopping (panes or change points) and session windows; top-N.
* ``counts``     - count windows and short trailing row frames.
* ``lateness``   - arrival-order watermarks and on-time / late / too-late labels.
* ``timers``     - timers that start when none runs: failure bursts, levels that do not fall.
* ``sequential`` - the highest values so far.
"""
