"""Image requests and detections, the class dictionary, and JMX relabelling."""

import hashlib
import base64
import json
import re

from pyspark.sql import functions as F

from emberflow.operators import images as G
from emberflow.plans import images, monitoring
from emberflow.session import configure_session
from tests import bruteforce as B
from tests.helpers import read_rows


def test_requests_carry_one_line_base64(spark, data_dir):
    got = {r.path: r for r in images.image_requests(spark, data_dir).collect()}
    for f in read_rows(data_dir, "image_files"):
        ext = f["path"].rsplit(".", 1)[-1].lower() if "." in f["path"] else ""
        if ext not in ("jpg", "jpeg"):
            assert f["path"] not in got
            continue
        req = json.loads(got[f["path"]].request)
        assert req == {"data": [base64.b64encode(f["content"]).decode()], "threshold": 0.25}
        assert got[f["path"]].length == f["length"]


def test_class_dictionary(spark, data_dir):
    rows = read_rows(data_dir, "class_dictionary")
    doc = json.loads([r for r in rows if r["file_name"] == "index_to_name.json"][0]["doc"])
    exp = {int(k): v for k, v in doc.items() if re.fullmatch(r"[+-]?[0-9]+", k)}
    got = {r.class_id: r.name for r in images.class_dictionary_rows(spark, data_dir).collect()}
    assert got == exp


def test_detections_match_bruteforce(spark, data_dir):
    rows = read_rows(data_dir, "class_dictionary")
    names = json.loads([r for r in rows if r["file_name"] == "index_to_name.json"][0]["doc"])
    paths = {f["path"] for f in read_rows(data_dir, "image_files")}
    exp = {}
    for c in read_rows(data_dir, "inference_calls"):
        if c["model"] != "vlm_model" or c["status"] != 200 or c["image_path"] not in paths:
            continue
        try:
            v = B.loads_exact(c["reply"])
        except Exception:
            continue
        if not isinstance(v, list) or not v or not isinstance(v[0], list):
            continue
        for pos, box in enumerate(v[0]):
            if not (isinstance(box, list) and len(box) == 6
                    and all(isinstance(x, (int, float)) and not isinstance(x, bool) for x in box)):
                continue
            x1, y1, x2, y2, score, cls = (float(x) for x in box)
            label = names.get(str(int(cls)))
            report = None if label is None else \
                f"{label}: {score * 100:.1f}% at [{x1:.1f},{y1:.1f}-{x2:.1f},{y2:.1f}]"
            exp[(c["call_id"], pos)] = (c["image_path"], x1, y1, x2, y2, score, int(cls), label, report)
    got = {(r.call_id, r.pos): (r.image_path, r.xmin, r.ymin, r.xmax, r.ymax, r.score, r.cls_id, r.label, r.report)
           for r in images.detect_image_objects(spark, data_dir).collect()}
    assert got == exp


def test_report_rounds_like_python(spark):
    configure_session(spark)
    vals = [0.25, 0.35, 0.45, 87.25, 1234.55, 0.05, 99.95]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r.s for r in df.select(G.one_decimal(F.col("x")).alias("s")).collect()]
    assert got == [f"{v:.1f}" for v in vals]


class StandInDetector:
    """Made up for the tests: boxes that stand in for an image detector's.

    It derives up to four boxes per image from a digest of the image bytes and keeps
    those scoring at least the request's threshold. Replies have the detector's shape.
    """

    def __call__(self, request: str) -> str:
        body = json.loads(request)
        threshold = float(body.get("threshold", 0.25))
        replies = []
        for image in body.get("data", []):
            digest = hashlib.sha256(base64.b64decode(image)).digest()
            boxes = []
            for i in range(4):
                b = digest[i * 8:(i + 1) * 8]
                x, y = b[0] * 2.5, b[1] * 1.9
                w, h = 10 + b[2] / 2, 10 + b[3] / 3
                score = round(b[4] / 255, 3)
                if score >= threshold:
                    boxes.append([round(x, 3), round(y, 3), round(x + w, 3), round(y + h, 3), score, float(b[5] % 4)])
            replies.append(boxes)
        return json.dumps(replies)


def test_score_images_runs_every_frame(spark, small_dir):
    out = images.score_images(spark, small_dir, StandInDetector()).collect()
    assert len(out) == images.image_requests(spark, small_dir).count()
    for r in out:
        reply = json.loads(r.reply)
        assert isinstance(reply, list)
        assert [list(b) for b in (r.boxes or [])] == (reply[0] if reply else [])
        assert r.box_count == len(r.boxes or [])


# The exporter's rules restated with Python's re, applied to each bean.
RULES = [
    (r"kafka.(\w+)<type=(.+), name=(.+)><>([a-z-]+)", lambda m: ("kafka_%s_%s" % (m[1], m[4]), m[2], m[3])),
    (r"kafka.(\w+)<type=(.+)><>([a-z-]+)", lambda m: ("kafka_%s_%s" % (m[1], m[3]), m[2], None)),
    (r"java.lang<type=OperatingSystem><>(\w+)", lambda m: ("java_lang_OperatingSystem_" + m[1], None, None)),
    (r"java.lang<type=Runtime><>Uptime", lambda m: ("java_lang_Runtime_Uptime", None, None)),
]
DOMAINS = {"kafka.server", "kafka.controller", "kafka.network", "kafka.log", "java.lang", "java.nio"}


def _relabel(bean):
    if bean.split("<", 1)[0] not in DOMAINS:
        return None
    for pattern, make in RULES:
        m = re.fullmatch(pattern, bean, re.ASCII)
        if m:
            name, lt, ln = make(m)
            return re.sub(r"[^a-zA-Z0-9_:]", "_", name.lower()), lt, ln
    return None


def test_relabel_matches_python(spark, data_dir):
    got = {(r.scrape_ts, r.instance, r.bean): (r.metric, r.label_type, r.label_name)
           for r in monitoring.relabel_jmx_beans(spark, data_dir).collect()}
    beans = read_rows(data_dir, "jmx_beans")
    exp_beans = {b["bean"]: _relabel(b["bean"]) for b in beans}
    assert {k[2] for k in got} == {b for b, v in exp_beans.items() if v is not None}
    for (_, _, bean), v in got.items():
        assert v == exp_beans[bean]


def test_jmx_tiles_take_newest(spark, data_dir):
    tiles = monitoring.jmx_broker_tiles(spark, data_dir).collect()
    rel = monitoring.relabel_jmx_beans(spark, data_dir).filter(~F.isnan("value"))
    series = rel.select("instance", "metric", "label_type", "label_name").distinct().count()
    assert len(tiles) == series
