"""What worker processes keep between the tasks of different jobs."""

import gc
import os
import weakref

from millwright.llm import bpe, near_dedup


def test_another_job_frees_what_the_last_one_kept(tokenizers_folder):
    spec = bpe.read_tokenizer(os.path.join(tokenizers_folder, "word_bpe_49k.json"))
    kept = weakref.ref(bpe.encoder(spec))
    assert kept() is bpe.encoder(spec)
    assert len(near_dedup.shingle_set("one two three four five", 4)) == 2
    gc.collect()
    assert kept() is None
