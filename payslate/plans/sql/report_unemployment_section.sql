SELECT bpronro, ternro, cliqnro, codmovper, renttotimp, aportrabseg, aporempseg, centrocosto FROM declaration
