from milepost.session import SHUFFLE_PARTITIONS, derive_session


def test_derived_session_inherits_runtime_config_without_modifying_parent(spark):
    parent = spark.newSession()
    parent.conf.set("spark.sql.files.maxPartitionBytes", "12345")
    parent.conf.set("io.file.buffer.size", "8192")
    original_conf = parent.conf.getAll

    derived = derive_session(parent, {SHUFFLE_PARTITIONS: "17"})

    assert derived.conf.getAll == original_conf | {SHUFFLE_PARTITIONS: "17"}
    assert parent.conf.getAll == original_conf
