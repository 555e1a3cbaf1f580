"""Folder sources read files into the landed-table shapes."""

import json
import os
import tempfile

from emberflow.operators.images import class_names, detector_requests
from emberflow.sources.files import read_class_file, read_image_folder


def test_image_folder_and_class_file(spark):
    root = tempfile.mkdtemp(prefix="emberflow-files-")
    # Made-up bytes standing in for camera frames.
    frames = {"a.jpg": b"\xff\xd8frame-a", "b.JPG": b"\xff\xd8frame-b", "c.png": b"png"}
    for name, data in frames.items():
        with open(os.path.join(root, name), "wb") as f:
            f.write(data)
    with open(os.path.join(root, "index_to_name.json"), "w") as f:
        json.dump({"0": "fire", "1": "smoke", "x": "other"}, f)
    files = read_image_folder(spark, root)
    assert sorted(os.path.basename(r.path) for r in files.collect()) == ["a.jpg", "b.JPG"]
    assert detector_requests(files).count() == 2
    names = {r.class_id: r.name for r in class_names(read_class_file(spark, os.path.join(root, "*.json"))).collect()}
    assert names == {0: "fire", 1: "smoke"}
