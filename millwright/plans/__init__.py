"""Jobs: each reads the stored tables of a folder and composes operators.

Batch jobs live in :mod:`millwright.plans.batch`; streaming jobs, which run a
checkpointed query and return what it wrote, in
:mod:`millwright.plans.streams`; the end-to-end pipeline in
:mod:`millwright.plans.pipeline`.
"""
