import os
from sparkmine.sources.text import read_baskets, read_edges, read_points, read_ratings


def _write(path, text):
    with open(path, "w") as f:
        f.write(text)


def test_readers_cope_with_crlf_padding_and_no_final_newline(spark, scratch):
    _write(os.path.join(scratch, "b.txt"), "1,2,3\r\n 4, 5\n\n7")
    got = sorted(r["items"] for r in read_baskets(spark, os.path.join(scratch, "b.txt")).collect())
    assert got == [[1, 2, 3], [4, 5], [7]]
    _write(os.path.join(scratch, "p.txt"), "0.5,1.5  \r\n 2,3")
    got = sorted(r["coords"] for r in read_points(spark, os.path.join(scratch, "p.txt")).collect())
    assert got == [[0.5, 1.5], [2.0, 3.0]]
    _write(os.path.join(scratch, "e.txt"), "1 2\n3\t4 extra\r\n5  6")
    got = sorted(tuple(r) for r in read_edges(spark, os.path.join(scratch, "e.txt")).collect())
    assert got == [(1, 2), (3, 4), (5, 6)]
    _write(os.path.join(scratch, "r.csv"), 'userId,movieId,rating,timestamp\n1,10,4.5,99\n2,"20",3,100\n')
    got = sorted(tuple(r) for r in read_ratings(spark, os.path.join(scratch, "r.csv")).collect())
    assert got == [(1, 10, 4.5), (2, 20, 3.0)]
