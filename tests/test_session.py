from tripwise.session import broadcast_by_measured_size


def test_estimates_alone_broadcast_only_small_tables(spark):
    static, measured = "spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"
    other = spark.newSession()
    other.conf.set(static, "20m")
    other.conf.unset(measured)
    broadcast_by_measured_size(other)
    assert (other.conf.get(static), other.conf.get(measured)) == ("1000000", str(20 << 20))
    other.conf.set(static, "100k")
    broadcast_by_measured_size(other)
    assert other.conf.get(static) == "100k"
